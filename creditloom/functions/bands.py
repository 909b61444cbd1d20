"""Labeled bands for bucketing borrowers and loans in reports."""

from dataclasses import dataclass

from creditloom.functions.sql import literal

UNKNOWN = "Desconocido"


@dataclass(frozen=True)
class Bands:
    """Numeric bins defined by ascending ``edges`` and ``len(edges) + 1`` labels.

    A value on an edge falls in the lower band unless ``right_closed`` is false. Nulls map to ``missing``.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    right_closed: bool = True
    missing: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            self.edges
        ):
            raise ValueError("bands need ascending edges and one label more than edges")

    def of(self, value: str) -> str:
        """Return the label of the band that contains ``value``."""
        operator = "<=" if self.right_closed else "<"
        branches = " ".join(
            f"WHEN {value} {operator} {literal(edge)} THEN {literal(label)}"
            for edge, label in zip(self.edges, self.labels)
        )
        return f"CASE WHEN {value} IS NULL THEN {literal(self.missing)} {branches} ELSE {literal(self.labels[-1])} END"


AGE_GROUP = Bands((25, 35, 50, 65), ("18-25", "26-35", "36-50", "51-65", "65+"))
INCOME_BRACKET = Bands((50_000, 100_000), ("Low", "Medium", "High"))
RISK_BUCKET = Bands(
    (40, 70), ("Low", "Medium", "High"), right_closed=False, missing=UNKNOWN
)
RISK_SEGMENT = Bands(
    (50, 75, 100), ("Bajo Riesgo", "Riesgo Medio", "Alto Riesgo", "Riesgo Extremo")
)
DEBT_BUCKET = Bands(
    (0.2, 0.4, 0.6), ("<=0.2", "0.2-0.4", "0.4-0.6", ">0.6"), missing=UNKNOWN
)
EMPLOYMENT_BUCKET = Bands((1, 5, 10), ("0-1", "2-5", "6-10", ">10"), missing=UNKNOWN)
EMPLOYMENT_CATEGORY = Bands((2, 10, 20), ("Nuevo", "Junior", "Senior", "Experto"))
ARREARS = Bands(
    (0, 30, 60, 90),
    ("AL_DIA", "MORA_30", "MORA_60", "MORA_90", "DEFAULT"),
    missing="AL_DIA",
)
