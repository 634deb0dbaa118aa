"""Writing systems that put no spaces between words."""

from __future__ import annotations

# Inside of a character class, for Python and Java patterns alike.
UNSPACED = "".join([
    "\u0e00-\u0fff",  # Thai, Lao, Tibetan
    "\u1000-\u109f\ua9e0-\ua9ff\uaa60-\uaa7f",  # Burmese
    "\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\uaa80-\uaadf",  # Khmer and the Tai scripts
    "\u1b00-\u1b7f\ua980-\ua9df",  # Balinese, Javanese
    "\u3005-\u3007\u3021-\u3029\u3031-\u3035\u3038-\u303c",  # signs that stand for Chinese characters
    "\u3041-\u312f\u31a0-\u31bf\u31f0-\u31ff\uff66-\uff9f",  # kana and Bopomofo
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\ua000-\ua4cf",  # Chinese characters, Yi
    "\U0001aff0-\U0001b16f\U00020000-\U0003ffff",  # rarer kana and Chinese characters
])
