"""Declarative registry of the landed datasets.

One record per (provider, entity): the fixed, ordered input columns (CSV files
bind to them by position), the landed table it usually arrives as, and the parts
of the composite silver key. Every later step reads this registry instead of
hard-coding a dataset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

ASYLUM = "country_of_asylum"
ORIGIN = "country_of_origin"
RESETTLEMENT = "country_of_resettlement"
ASYLUM_ISO = "country_of_asylum_iso"
ORIGIN_ISO = "country_of_origin_iso"
RESETTLEMENT_ISO = "country_of_resettlement_iso"

#: Population years kept by the resident-population reshape: 2000 and 2015–2024.
DEFAULT_POPULATION_YEARS: tuple[int, ...] = (2000, *range(2015, 2025))


@dataclass(frozen=True)
class Dataset:
    provider: str
    entity: str
    table: str | None
    columns: tuple[tuple[str, str], ...]
    key_parts: tuple[str, ...] = ()
    key_name: str | None = None
    tags: tuple[str, ...] = field(default_factory=tuple)

    @property
    def name(self) -> str:
        return f"{self.provider}_{self.entity}"

    @property
    def key_column(self) -> str:
        return self.key_name or f"id_{self.entity}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        types = {"int": IntegerType(), "long": LongType(), "string": StringType()}
        return StructType([StructField(c, types[t], True) for c, t in self.columns])

    @property
    def is_wide_population(self) -> bool:
        return "wide_population" in self.tags


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    """``"year:int, country_of_asylum, total:long"`` to ``((name, type), ...)``."""
    out = []
    for item in spec.split(","):
        name, _, kind = item.strip().partition(":")
        out.append((name, kind or "string"))
    return tuple(out)


_FLOW = f"year:int, {ASYLUM}, {ORIGIN}, {ASYLUM_ISO}, {ORIGIN_ISO}"
_BANDS = ", ".join(
    f"{sex}_{band}:long"
    for sex in ("female", "male")
    for band in ("0_4", "5_11", "12_17", "18_59", "60_plus", "other", "total")
)

DATASETS: tuple[Dataset, ...] = (
    Dataset("UNHCR", "asylumapplications", "asylum_applications",
            _cols(f"{_FLOW}, procedure_type, application_type, decision_level, app_pc, applied:long"),
            (ASYLUM_ISO, ORIGIN_ISO, "procedure_type", "application_type", "decision_level", "app_pc")),
    Dataset("UNHCR", "asylumdecisions", "asylum_decisions",
            _cols(f"{_FLOW}, procedure_type, dec_level, dec_pc, dec_recognized:long, dec_other:long,"
                  " dec_rejected:long, dec_closed:long, dec_total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO, "procedure_type", "dec_level", "dec_pc")),
    Dataset("UNHCR", "population", "displaced_population",
            _cols(f"{_FLOW}, {_BANDS}, total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO)),
    Dataset("UNHCR", "idpidmc", "idp_stocks",
            _cols(f"year:int, {ORIGIN}, {ORIGIN_ISO}, total:long"),
            ("year", ORIGIN_ISO)),
    Dataset("UNHCR", "idpreturnees", "idp_returns",
            _cols(f"year:int, {ORIGIN}, {ORIGIN_ISO}, total:long"),
            ("year", ORIGIN_ISO)),
    Dataset("UNHCR", "refugeereturnees", "refugee_returns",
            _cols(f"{_FLOW}, total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO)),
    Dataset("UNHCR", "refugeenaturalization", "naturalisations",
            _cols(f"{_FLOW}, total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO)),
    Dataset("UNHCR", "resettlementneeds", "resettlement_needs",
            _cols(f"{_FLOW}, total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO)),
    Dataset("UNHCR", "resettlementsubmissionrequests", "resettlement_requests",
            _cols(f"year:int, {ASYLUM}, {ORIGIN}, {RESETTLEMENT}, {ASYLUM_ISO}, {ORIGIN_ISO},"
                  f" {RESETTLEMENT_ISO}, cases:long, persons:long, month"),
            ("year", ASYLUM_ISO, ORIGIN_ISO, RESETTLEMENT_ISO)),
    Dataset("UNHCR", "resettlementsubmissions", "resettlement_submissions",
            _cols(f"year:int, {RESETTLEMENT}, {ORIGIN}, {RESETTLEMENT_ISO}, {ORIGIN_ISO}, total:long, month"),
            ("year", RESETTLEMENT_ISO, ORIGIN_ISO)),
    Dataset("UNHCR", "resettlementdepartures", "resettlement_departures",
            _cols(f"year:int, {ASYLUM}, {ORIGIN}, {RESETTLEMENT}, {ASYLUM_ISO}, {ORIGIN_ISO},"
                  f" {RESETTLEMENT_ISO}, total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO, RESETTLEMENT_ISO)),
    Dataset("WorldBank", "worlddevelopmentindicators", "country_indicators",
            _cols("series_name, series_code, country_name, country_code, yr1990:long, yr2000:long, "
                  + ", ".join(f"yr{y}:long" for y in range(2015, 2025))),
            ("country_code",), key_name="country_code",
            tags=("wide_population",)),
    # Extracts that not every deployment lands: monthly nowcasts, refugees under a
    # separate mandate and departures by month. They standardise like the others.
    Dataset("UNHCR", "nowcasting", "nowcasting",
            _cols(f"year:int, month, {ASYLUM}, {ORIGIN}, {ASYLUM_ISO}, {ORIGIN_ISO},"
                  " refugees:long, asylum_seekers:long, source"),
            ("year", ASYLUM_ISO, ORIGIN_ISO), tags=("optional",)),
    Dataset("UNHCR", "palestinerefugees", "palestine_refugees",
            _cols(f"{_FLOW}, population_type, "
                  + ", ".join(f"{sex}_{band}:long" for sex in ("female", "male")
                              for band in ("0_4", "5_11", "12_17", "18_59", "60+", "total"))
                  + ", total:long"),
            ("year", ASYLUM_ISO, ORIGIN_ISO, "population_type"), tags=("optional",)),
    Dataset("UNHCR", "resettlementdeparturemonths", "resettlement_departure_months",
            _cols(f"year:int, {ASYLUM}, {ORIGIN}, {RESETTLEMENT}, {ASYLUM_ISO}, {ORIGIN_ISO},"
                  f" {RESETTLEMENT_ISO}, total:long, month"),
            ("year", ASYLUM_ISO, ORIGIN_ISO, RESETTLEMENT_ISO, "month"), tags=("optional", "detail")),
)

#: The twelve datasets that always arrive as landed tables, in landing order.
LANDED: tuple[Dataset, ...] = tuple(d for d in DATASETS if d.table is not None and "optional" not in d.tags)

#: Every dataset that is no closer view of another one.
EXTRACTS: tuple[Dataset, ...] = tuple(d for d in DATASETS if "detail" not in d.tags)


def by_entity(entity: str) -> Dataset:
    for d in DATASETS:
        if d.entity == entity:
            return d
    raise KeyError(f"unknown dataset entity {entity!r}; known: {[d.entity for d in DATASETS]}")


def by_table(table: str) -> Dataset:
    for d in DATASETS:
        if d.table == table:
            return d
    raise KeyError(f"no dataset lands as table {table!r}")


def by_name(provider: str, entity: str) -> Dataset:
    for d in DATASETS:
        if d.provider.lower() == provider.lower() and d.entity == entity:
            return d
    raise KeyError(f"unknown dataset {provider}_{entity}")


def parse_file_name(file_name: str) -> tuple[str, str]:
    """``UNHCR_asylumapplications.csv`` to ``("UNHCR", "asylumapplications")``.

    The provider is the text before the first ``_``; the entity is the next
    ``_``-separated token up to its first ``.``. A name without ``_`` is an error.
    """
    base = file_name.rstrip("/").rsplit("/", 1)[-1]
    if "_" not in base:
        raise ValueError(f"landed file {base!r} is not named <provider>_<entity>.csv")
    provider, rest = base.split("_", 1)
    entity = rest.split("_", 1)[0].split(".", 1)[0]
    return provider, entity
