"""Terms of texts: maximal runs of letters, digits and characters beyond ASCII, with only A-Z in lower case."""

from __future__ import annotations

import string

_SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)
_TERM_BYTES = bytes.maketrans(_SEPARATORS + string.ascii_uppercase.encode(), b" " * len(_SEPARATORS) + string.ascii_lowercase.encode())


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, as UTF-8; a null text has none."""
    return text.encode().translate(_TERM_BYTES).split() if text else []
