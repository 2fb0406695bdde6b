"""waivra: premium-waiver reserve valuation and analysis of movement on Spark.

Values the future premiums a life insurer has waived (a survival-weighted
present value per policy) and explains how that liability moves from one month
end to the next: interest rate, FX, aging, and new, terminated or continuing
business. Every step is a DataFrame operation, so the same plans run on a
laptop and on a cluster.
"""

from .errors import DataQualityError
from .sources.extracts import Extracts, read_extracts

__all__ = ["DataQualityError", "Extracts", "read_extracts"]
