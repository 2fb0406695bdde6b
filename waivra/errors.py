"""Errors raised when input data or configuration cannot be valued."""

from __future__ import annotations


class DataQualityError(ValueError):
    """Raised by a gate when its violation table is not empty.

    ``check`` names the gate, ``count`` is the number of violations and
    ``sample`` holds up to a small, fixed number of example keys. A gate of several
    checks lists all that failed in ``failed``, as (check, count, sample); the other
    attributes are then those of the first.
    """

    def __init__(self, check: str, count: int = 0, sample: list | None = None, detail: str = "",
                 failed: list[tuple[str, int, list]] | None = None):
        self.check = check
        self.count = count
        self.sample = list(sample or [])
        self.failed = failed or [(check, count, self.sample)]
        msg = f"{check}: {count} violation(s)"
        if detail:
            msg += f" ({detail})"
        if self.sample:
            msg += f"; sample: {self.sample}"
        for name, n, some in self.failed[1:]:
            msg += f"; {name}: {n} violation(s)" + (f"; sample: {some}" if some else "")
        super().__init__(msg)
