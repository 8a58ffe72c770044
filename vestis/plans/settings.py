"""What the caller of a whole run may decide."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import ts_lit


@dataclass(frozen=True)
class RunSettings:
    """One object that every stage of a run takes its parameters from.

    ``snapshot`` is the time the run stands at: lines from then on are left out,
    and without it all lines count and the run stands one day after the latest.
    ``scoring``, ``costing`` and ``model`` are keyword arguments of
    :func:`~vestis.operators.rfm.rfm_scores`,
    :func:`~vestis.operators.costs.line_costs` and the boosted trees."""

    snapshot: dt.datetime | None = None
    scoring: Mapping[str, object] = field(default_factory=dict)
    costing: Mapping[str, object] = field(default_factory=dict)
    model: Mapping[str, object] = field(default_factory=dict)
    n_recommendations: int = P.N_RECOMMENDATIONS
    n_targets: int = P.BRIEF_SIZE
    season_filter: tuple[str, ...] | None = None

    def known_lines(self, lines: DataFrame) -> DataFrame:
        """The lines a run at this snapshot may know."""
        return lines if self.snapshot is None else lines.where(F.col("order_date") < ts_lit(self.snapshot))

    def stage_key(self) -> str | None:
        """What saved stage tables depend on; None for a run by the defaults."""
        parts = (self.snapshot, sorted(self.scoring.items()), sorted(self.costing.items()), sorted(self.model.items()))
        return repr(parts) if any(parts) else None
