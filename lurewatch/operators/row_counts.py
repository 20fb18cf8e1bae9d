"""Count accepted and rejected rows during the write, without an extra scan."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, substring_index

# Rejection reasons for files and records. An Observation cannot group, so each has its own counter.
REASONS = (
    "unreadable",
    "too_large",
    "malformed",
    "empty",
    "no_text_column",
    "no_label_column",
    "extra_fields",
    "no_text",
    "bad_label",
)


class RowCounts:
    """Row count metrics for one DataFrame whose `reason` column is null for accepted rows."""

    def __init__(self):
        self._observation = Observation()

    def observe(self, df: DataFrame) -> DataFrame:
        """Return `df` with the counters attached. They are computed during its first action."""
        reason_code = substring_index("reason", ":", 1)
        return df.observe(
            self._observation,
            count_if(reason_code.isNull()).alias("accepted"),
            *(count_if(reason_code == reason).alias(reason) for reason in REASONS),
            count_if(~reason_code.isin(*REASONS)).alias("other"),
        )

    @property
    def accepted(self) -> int:
        """The number of accepted rows. Blocks until the action completes."""
        return self._observation.get["accepted"]

    @property
    def refused(self) -> dict[str, int]:
        """The non-zero counts of rejected rows by reason. Blocks until the action completes."""
        return {
            name: n
            for name, n in self._observation.get.items()
            if n and name != "accepted"
        }
