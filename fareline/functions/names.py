"""Column-name normalizers."""

from __future__ import annotations

import re

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """Insert ``_`` between a lower-case letter or digit and a following capital, then lower-case.

    ``VendorID`` becomes ``vendor_id`` and ``PULocationID`` becomes ``pulocation_id``.
    """
    return _CAMEL_BOUNDARY.sub("_", name).lower()


def lower_underscore(name: str) -> str:
    """Turn spaces into ``_`` and lower-case; ``VendorID`` becomes ``vendorid``."""
    return name.replace(" ", "_").lower()
