"""Dated output names: ``<base>_<yyyyMMdd>[_<suffix>-<n>].<ext>`` and ``<base>_<yyyyMMdd>.ctl``."""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass


@dataclass(frozen=True)
class DatedNaming:
    base: str
    pos_dt: _dt.date
    extension: str
    part_suffix: str | None = "part"

    @property
    def date_text(self) -> str:
        return self.pos_dt.strftime("%Y%m%d")

    @property
    def numbered(self) -> bool:
        return bool(self.part_suffix)

    def data_name(self, part: int = 0) -> str:
        if self.part_suffix:
            return f"{self.base}_{self.date_text}_{self.part_suffix}-{part}.{self.extension}"
        return f"{self.base}_{self.date_text}.{self.extension}"

    def control_name(self) -> str:
        return f"{self.base}_{self.date_text}.ctl"

    def owns(self, name: str) -> bool:
        """True for any data part or control file of this dataset and date (earlier runs included)."""
        b, d = re.escape(self.base), self.date_text
        ext = re.escape(self.extension)
        if self.part_suffix:
            data = rf"{b}_{d}_{re.escape(self.part_suffix)}-\d+\.{ext}"
        else:
            data = rf"{b}_{d}\.{ext}"
        return re.fullmatch(data, name) is not None or name == self.control_name()
