"""Plain-Python versions of the column rules, used as independent checks."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

_PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def python_amount(text):
    """The amount rule: drop ',' and '$'; a '-' means a range of two plain
    numbers; empty is 0; otherwise a plain number; else None (malformed)."""
    s = None if text is None else text.replace(",", "").replace("$", "")
    if s is not None and "-" in s:
        parts = s.split(" - ")
        if len(parts) < 2 or not all(_PLAIN.fullmatch(p.strip(" ")) for p in parts[:2]):
            return None
        value = (Decimal(parts[0].strip(" ")) + Decimal(parts[1].strip(" "))) / 2
    elif s is None or s == "":
        value = Decimal(0)
    elif _PLAIN.fullmatch(s.strip(" ")):
        value = Decimal(s.strip(" "))
    else:
        return None
    return value.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def python_bin(rating):
    """The half-star bin of a rating compared as a 32-bit float."""
    if rating is None:
        return 0.0
    r = float(np.float32(rating))
    if math.isnan(r) or r < 0.5:
        return 0.0
    return 4.5 if r >= 4.5 else math.floor(r * 2) / 2
