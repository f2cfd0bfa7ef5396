"""Column roles of a panel table.

Operators take a :class:`PanelSpec` instead of hard-coding names, so any
entity-by-period table can be processed.  ``CREDIT_PANEL`` describes the bank
client panel the jobs in :mod:`monthwise.jobs` run on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class PanelSpec:
    """Names and types of a panel's columns.

    entity / time     the key; time is a ``yyyyMM`` integer.
    label             the 0/1 event to predict.
    event_count       a count that reveals the label; never a model feature.
    measures          numeric measures used by window features.
    columns           all declared columns in declared order with Spark types.
    """

    entity: str
    time: str
    label: str
    event_count: str
    grade: str
    measures: tuple[str, ...]
    columns: tuple[tuple[str, T.DataType], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Every declared column except the key."""
        return [c for c in self.column_names if c not in (self.entity, self.time)]

    @property
    def activity_measures(self) -> list[str]:
        """Measures other than the grade."""
        return [c for c in self.measures if c != self.grade]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


# The twelve declared columns of the client-month panel, in declared order.
CREDIT_PANEL = PanelSpec(
    entity="client_nr",
    time="yearmonth",
    label="credit_application",
    event_count="nr_credit_applications",
    grade="CRG",
    measures=(
        "total_nr_trx",
        "nr_debit_trx",
        "volume_debit_trx",
        "nr_credit_trx",
        "volume_credit_trx",
        "min_balance",
        "max_balance",
        "CRG",
    ),
    columns=(
        ("client_nr", T.LongType()),
        ("yearmonth", T.IntegerType()),
        ("credit_application", T.IntegerType()),
        ("nr_credit_applications", T.LongType()),
        ("total_nr_trx", T.LongType()),
        ("nr_debit_trx", T.LongType()),
        ("volume_debit_trx", T.LongType()),
        ("nr_credit_trx", T.LongType()),
        ("volume_credit_trx", T.LongType()),
        ("min_balance", T.LongType()),
        ("max_balance", T.LongType()),
        ("CRG", T.DoubleType()),
    ),
)

# First and last month of the panel's calendar, used by the dense monthly layouts.
FIRST_MONTH = 201401
LAST_MONTH = 201608
