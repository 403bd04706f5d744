"""Rule-based RFM segment labels.

The first matching rule wins. Score 0 means "not scored" (no usable date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels, in rule order.
NON_DONOR = "Non-Donor"
CHAMPIONS = "Champions"
POTENTIAL_LOYALISTS = "Potential Loyalists"
LOYALISTS = "Loyalists"
RECENT_DONORS = "Recent Donors"
HIGH_VALUE_DONORS = "High Value Donors"
AT_RISK = "At-Risk / Lapsed"
OTHER_DONORS = "Other Donors"
# Label for donors left unscored: the master job names the missing date,
# the profile job folds them into the default segment.
MASTER_UNSCORED = "Other Donors (Date Missing)"
PROFILE_UNSCORED = OTHER_DONORS

# Segments the treemap report leaves out as not actionable.
NOT_ACTIONABLE = (NON_DONOR, MASTER_UNSCORED)


def segment_label(total_gifts: Column, r: Column, f: Column, m: Column,
                  unscored_label: str = MASTER_UNSCORED) -> Column:
    """CASE WHEN chain of the nine segment rules (one native expression)."""
    return (F.when(total_gifts == 0, NON_DONOR)
            .when(r == 0, unscored_label)
            .when((r >= 4) & (f >= 4) & (m >= 4), CHAMPIONS)
            .when((r >= 4) & (f >= 4), POTENTIAL_LOYALISTS)
            .when(f >= 4, LOYALISTS)
            .when(r >= 4, RECENT_DONORS)
            .when(m >= 4, HIGH_VALUE_DONORS)
            .when(r <= 2, AT_RISK)
            .otherwise(OTHER_DONORS))
