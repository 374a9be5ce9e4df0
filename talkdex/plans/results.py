"""Per-stage job results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit


@dataclass(frozen=True)
class StageResult:
    """The result of a stage: one row per processed item, with ``error`` set on failures.

    Rows are read from persisted tables, so evaluating them does not rerun requests or recognition.
    """

    stage: str
    rows: DataFrame

    def totals(self) -> dict[str, str | int]:
        """Return the stage name and its attempted, succeeded and failed counts."""
        error = col("error") if "error" in self.rows.columns else lit(None)
        attempted, failed = self.rows.agg(count("*"), count(error)).first()
        return {
            "stage": self.stage,
            "attempted": attempted,
            "succeeded": attempted - failed,
            "failed": failed,
        }
