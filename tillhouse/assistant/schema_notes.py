"""Build the SQL assistant's schema briefing: warehouse columns, values, ID formats and join keys."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.churn.scores import RISK_LEVELS, SCORES_SCHEMA
from tillhouse.defaults import WAREHOUSE_NAMESPACE
from tillhouse.operators.frames import quote_identifier
from tillhouse.quality import suites
from tillhouse.runtime.jobs import run_concurrently, create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import LONG, SCORES_TABLE, TEXT, WAREHOUSE_TABLES, build_schema
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.conform import ACTIVITY, ORDERS, TICKETS
from tillhouse.warehouse.keys import KEYED_DIMENSIONS

COLUMN_PROFILE_SCHEMA = build_schema(
    table_name=TEXT,
    column_name=TEXT,
    known_values=ArrayType(TEXT),
    other_rows=LONG,
    example=TEXT,
    description=TEXT,
)

_VERSION_FILE_TEMPLATE = "edition-{}.json"

_TABLE_SCHEMAS = WAREHOUSE_TABLES | {SCORES_TABLE: SCORES_SCHEMA}

_KNOWN_VALUES = {
    "segment": suites.SEGMENTS,
    "category": suites.CATEGORIES,
    "source": suites.SOURCES,
    "goal": suites.GOALS,
    "device_type": suites.DEVICES,
    "issue_type": suites.ISSUE_TYPES,
    "channel": suites.CHANNELS,
    "resolution_status": suites.STATUSES,
    "risk_level": RISK_LEVELS,
}

# Foreign key targets by column name. These apply only to non-dimension tables.
_FOREIGN_KEYS = {
    **{
        column: f"{dimension.table}.{column}"
        for dimension in KEYED_DIMENSIONS.values()
        for column in (dimension.natural_key, dimension.key)
    },
    **{fact.date_key: "dim_date.date_key" for fact in (ORDERS, ACTIVITY, TICKETS)},
    "campaign_id": "dim_campaign.campaign_id",
    "order_date": "dim_date.full_date",
    "start_date": "dim_date.full_date",
    "activity_timestamp": "dim_date.full_date by its date",
    "created_at": "dim_date.full_date by its date",
}

_SYSTEM_PROMPT_TEMPLATE = """\
You turn a retailer's business questions into Spark SQL. These tables exist:

{tables}

Text is compared exactly, so spell values and ids as they stand here. An order's price is the \
revenue of the whole order, so do not multiply it by the quantity. A question may build on the \
ones before it. Add a row limit only when the question names a number of rows.
Reply with one bare, read-only SQL query, writing each table as {namespace}.<table>, without \
explanation or markup."""


@dataclass(frozen=True)
class ColumnProfile:
    """Metadata for one column. The last two attributes are populated only by profiling the table.

    Attributes:
        other_rows: number of rows with a non-null value outside `known_values`.
        example: the minimum non-empty value of an ID column.
    """

    table_name: str
    column_name: str
    data_type: str
    other_rows: int | None = None
    example: str | None = None

    @property
    def known_values(self) -> list[str] | None:
        """The column's accepted values, sorted, or None if none are defined."""
        return sorted(_KNOWN_VALUES.get(self.column_name, ())) or None

    @property
    def description(self) -> str:
        parts = [f"{self.column_name} {self.data_type}"]
        if self.known_values:
            parts.append(
                "one of " + ", ".join(f"'{value}'" for value in self.known_values)
            )
        if self.other_rows:
            parts.append("though some rows hold other values")
        if self.example is not None:
            parts.append(f"for example '{self.example}'")
        if self.column_name in _FOREIGN_KEYS and not self.table_name.startswith("dim_"):
            parts.append(f"refers to {_FOREIGN_KEYS[self.column_name]}")
        return ", ".join(parts)


def render_schema_briefing(
    schemas: Mapping[str, StructType] = _TABLE_SCHEMAS,
    namespace: str = WAREHOUSE_NAMESPACE,
) -> str:
    """Render the system prompt from schemas alone, without profiled values such as examples."""
    profiles = chain.from_iterable(
        _profiles_from_schema(name, schema) for name, schema in schemas.items()
    )
    return render_briefing(profiles, namespace)


def render_briefing(
    profiles: Iterable[ColumnProfile], namespace: str = WAREHOUSE_NAMESPACE
) -> str:
    """Render the system prompt from column profiles, which must already be grouped by table."""
    table_descriptions = (
        f"{namespace}.{table}({'; '.join(profile.description for profile in table_profiles)})"
        for table, table_profiles in groupby(profiles, attrgetter("table_name"))
    )
    return _SYSTEM_PROMPT_TEMPLATE.format(
        tables="\n".join(table_descriptions), namespace=namespace
    )


def profile_columns(store: TableStore) -> list[ColumnProfile]:
    """Profile every column in the store.

    Each table is aggregated to a single row in one scan of its ID and categorical columns.
    """

    def profile_table(table: str) -> list[ColumnProfile]:
        df = store.read(table)
        profiles = _profiles_from_schema(table, df.schema)
        agg_exprs = {
            profile: expr
            for profile in profiles
            if (expr := _build_profile_aggregate(profile)) is not None
        }
        stats = (
            dict(zip(agg_exprs, df.agg(*agg_exprs.values()).first()))
            if agg_exprs
            else {}
        )
        return [
            replace(profile, **stats[profile].asDict()) if profile in stats else profile
            for profile in profiles
        ]

    return list(
        chain.from_iterable(
            run_concurrently(store.spark, profile_table, store.tables())
        )
    )


def publish_briefing(
    store: TableStore, folder: SharedPath, namespace: str = WAREHOUSE_NAMESPACE
) -> DataFrame:
    """Profile the store, write a new briefing version to `folder`, and return the column profiles.

    Each version is a new file (`edition-0.json` and so on) with the briefing under `text`. The
    returned DataFrame follows `COLUMN_PROFILE_SCHEMA`.
    """
    profiles = profile_columns(store)
    briefing = render_briefing(profiles, namespace)
    version_path = folder.make_folder() / _VERSION_FILE_TEMPLATE.format(
        _count_versions(folder)
    )
    version_path.write_json(
        {
            "text": briefing,
            "from_schemas": _build_briefing_from_schemas(store, namespace),
        }
    )
    return create_local_df(
        store.spark,
        map(attrgetter(*COLUMN_PROFILE_SCHEMA.names), profiles),
        COLUMN_PROFILE_SCHEMA,
    )


def get_current_briefing(
    store: TableStore, folder: SharedPath, namespace: str = WAREHOUSE_NAMESPACE
) -> str:
    """Return the latest briefing if it matches the current schemas, else a schema-only briefing.

    Neither case reads table rows, so a question never waits for a warehouse scan.
    """
    schema_briefing = _build_briefing_from_schemas(store, namespace)
    version_count = _count_versions(folder)
    latest = (
        (folder / _VERSION_FILE_TEMPLATE.format(version_count - 1)).read_json()
        if version_count
        else {}
    )
    return (
        latest["text"]
        if latest.get("from_schemas") == schema_briefing
        else schema_briefing
    )


def _count_versions(folder: SharedPath) -> int:
    return len(folder.glob(_VERSION_FILE_TEMPLATE.format("*")))


def _build_briefing_from_schemas(store: TableStore, namespace: str) -> str:
    return render_schema_briefing(
        {table: store.read(table).schema for table in store.tables()}, namespace
    )


def _profiles_from_schema(table: str, schema: StructType) -> list[ColumnProfile]:
    return [
        ColumnProfile(table, field.name, field.dataType.simpleString())
        for field in schema
    ]


def _build_profile_aggregate(profile: ColumnProfile) -> Column | None:
    """Build a struct aggregate whose field is named after the profile attribute it populates."""
    value = F.col(quote_identifier(profile.column_name)).cast(TEXT)
    if profile.known_values:
        return F.struct(
            F.count_if(~value.isin(profile.known_values)).alias("other_rows")
        )
    if profile.column_name.endswith("_id"):
        return F.struct(F.min(F.when(value != "", value)).alias("example"))
    return None
