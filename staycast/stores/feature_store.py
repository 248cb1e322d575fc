"""Named, versioned feature groups with a primary key, an event time and column descriptions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from staycast.schemas import EVENT_TIME, KEY
from staycast.sources import storage
from staycast.sources.tables import collect_bounded
from staycast.sources.workspace import Workspace
from staycast.stores.keyed_table import KeyedTable

DEFAULT_VERSION = 2

_FOLDER = "feature_store"


def load_group_schemas(
    feature_columns: DataFrame, source_schema: StructType
) -> dict[str, StructType]:
    """Build each group's schema from its configured columns that exist in ``source_schema``.

    Columns keep their configured order, and descriptions become column comments.
    """
    column_specs = collect_bounded(feature_columns, "feature columns")
    schemas = defaultdict(StructType)
    for row in sorted(
        column_specs, key=lambda row: (row.group_name, row.column_no, row.column_name)
    ):
        schema = schemas[row.group_name]
        if (
            row.column_name in source_schema.names
            and row.column_name not in schema.names
        ):
            metadata = {} if row.description is None else {"comment": row.description}
            schema.add(
                row.column_name,
                source_schema[row.column_name].dataType,
                metadata=metadata,
            )
    return dict(schemas)


@dataclass(frozen=True)
class FeatureGroup:
    """A feature group version. Its table stores ``columns`` plus the key, event time and precedence columns."""

    name: str
    version: int
    description: str
    columns: Sequence[str]
    event_time: str
    table: KeyedTable

    @property
    def fields(self) -> list[StructField]:
        return [self.table.schema[name] for name in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(self.fields)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self, df: DataFrame, one_row_per_key: bool = False, skip_unchanged: bool = False
    ) -> None:
        """Upsert rows by key, leaving other keys and other versions unchanged."""
        self.table.merge(df.to(self.table.schema), one_row_per_key, skip_unchanged)


def join_groups(groups: Sequence[FeatureGroup]) -> DataFrame:
    """Inner join one or more groups on the primary key, taking each column from the first group that lists it."""
    joined = None
    for group in groups:
        existing_cols = [KEY] if joined is None else joined.columns
        features = group.read().select(
            KEY, *(name for name in group.columns if name not in existing_cols)
        )
        joined = features if joined is None else joined.join(features, KEY)
    return joined


@dataclass(frozen=True)
class GroupSettings:
    """Ingestion target settings: the table name prefix, and versions and descriptions keyed by group name."""

    prefix: str = ""
    versions: Mapping[str, int] = field(default_factory=dict)
    descriptions: Mapping[str, str] = field(default_factory=dict)

    def table_name(self, group_name: str) -> str:
        return f"{self.prefix}_{group_name}" if self.prefix else group_name

    def version(self, group_name: str) -> int:
        return self.versions.get(group_name, DEFAULT_VERSION)

    def description(self, group_name: str) -> str:
        return self.descriptions.get(group_name, "")


@dataclass(frozen=True)
class FeatureStore:
    """The feature groups of a workspace, each stored at ``feature_store/<name>/v<version>``."""

    workspace: Workspace

    def get_or_create(
        self,
        name: str,
        feature_schema: StructType,
        version: int = DEFAULT_VERSION,
        precedence: Sequence[str] = (EVENT_TIME,),
        description: str = "",
    ) -> FeatureGroup:
        """Return a feature group, creating it if it does not exist.

        Rows are deduplicated by key, keeping the highest ``precedence``. An existing version keeps its original
        description.
        """
        table_schema = StructType(
            [
                StructField(f.name, f.dataType, metadata=f.metadata)
                for f in feature_schema
            ]
        )
        for column in (KEY, EVENT_TIME, *precedence):
            if column not in table_schema.names:
                table_schema.add(
                    column, "timestamp_ntz" if column == EVENT_TIME else "long"
                )
        if self.has(name, version):
            group = self.get(name, version)
            if group.table.schema.simpleString() != table_schema.simpleString():
                raise ValueError(
                    f"Version {version} of {name} has other columns; store these as a new version"
                )
            return group
        definition = {
            "description": description,
            "primary_key": [KEY],
            "event_time": EVENT_TIME,
            "precedence": list(precedence),
            "columns": feature_schema.names,
            "schema": table_schema.jsonValue(),
        }
        self.workspace.write_document(_definition_path(name, version), definition)
        return self._group(name, version, definition)

    def declare(
        self,
        schemas: Mapping[str, StructType],
        settings: GroupSettings,
        precedence: Sequence[str] = (EVENT_TIME,),
    ) -> list[FeatureGroup]:
        """Get or create a feature group for each schema, using the given ingestion settings."""
        return [
            self.get_or_create(
                settings.table_name(name),
                schema,
                settings.version(name),
                precedence,
                settings.description(name),
            )
            for name, schema in schemas.items()
        ]

    def has(self, name: str, version: int = DEFAULT_VERSION) -> bool:
        return self.workspace.has_document(_definition_path(name, version))

    def get(self, name: str, version: int = DEFAULT_VERSION) -> FeatureGroup:
        return self._group(
            name, version, self.workspace.read_document(_definition_path(name, version))
        )

    def groups(self) -> list[FeatureGroup]:
        """Return all versions of all feature groups, discovered by listing the store's folders."""
        spark = self.workspace.spark
        root = self.workspace.path(_FOLDER)
        group_ids = [
            (unquote(folder), int(version.removeprefix("v")))
            for folder in storage.list_names(spark, root)
            for version in storage.list_names(spark, f"{root}/{folder}")
        ]
        return [self.get(*group_id) for group_id in group_ids if self.has(*group_id)]

    def _group(self, name: str, version: int, definition: Mapping) -> FeatureGroup:
        table = KeyedTable(
            self.workspace.spark,
            self.workspace.path(_group_path(name, version)),
            StructType.fromJson(definition["schema"]),
            definition["primary_key"],
            definition["precedence"],
        )
        description = definition.get("description", "")
        return FeatureGroup(
            name,
            version,
            description,
            definition["columns"],
            definition["event_time"],
            table,
        )


def _group_path(name: str, version: int) -> str:
    return f"{_FOLDER}/{storage.encode_path_segment(name)}/v{version}"


def _definition_path(name: str, version: int) -> str:
    return f"{_group_path(name, version)}/group.json"
