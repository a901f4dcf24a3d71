"""Save and load bundles: the aggregation stage's outputs, consumed by the forecasting stage."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiercast.runtime.actions import run_concurrently
from tiercast.sources import files
from tiercast.sources.versions import write_version, require_version

DEFAULT_LEVELS = ("total", "shop_id", "item_id")
DEFAULT_LEVEL_TYPES = "total string, shop_id bigint, item_id bigint"
DEFAULT_SEASON_LENGTH = 30

_SETTINGS_FILE = "settings.json"
_TABLES = ("series", "summing_matrix", "level_tags")


@dataclass(frozen=True)
class Settings:
    """Forecast configuration: the hierarchy's level columns (root first) and model settings."""

    levels: tuple[str, ...] = DEFAULT_LEVELS
    season_length: int = DEFAULT_SEASON_LENGTH
    model: str = "auto_ets"
    frequency: str = "D"

    def __post_init__(self) -> None:
        if not self.levels or len(set(self.levels)) < len(self.levels):
            raise ValueError(f"levels must be distinct column names, not {self.levels}")
        if self.season_length < 1:
            raise ValueError(
                f"the season length must be at least 1, not {self.season_length}"
            )
        if (self.model, self.frequency) != ("auto_ets", "D"):
            raise ValueError(
                "only automatic exponential smoothing of daily series is supported"
            )


@dataclass(frozen=True)
class Bundle:
    """A hierarchy's settings, node series, summing matrix (node-to-leaf mapping) and level tags."""

    settings: Settings
    series: DataFrame
    summing_matrix: DataFrame
    level_tags: DataFrame

    @property
    def level_types(self) -> StructType:
        """Schema of the level columns, with their original types from the panel."""
        return self.level_tags.select(*self.settings.levels).schema


def save_bundle(bundle: Bundle, path: str) -> None:
    """Save the settings and tables, atomically replacing any existing bundle at ``path``."""
    spark = bundle.series.sparkSession
    tables = {name: getattr(bundle, name) for name in _TABLES}
    with write_version(spark, path) as version:
        files.write_json(
            spark, f"{version.folder}/{_SETTINGS_FILE}", asdict(bundle.settings)
        )
        write_actions = [
            partial(table.write.parquet, f"{version.folder}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(spark, *write_actions)
        version.details["schemas"] = {
            name: table.schema.jsonValue() for name, table in tables.items()
        }


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle; raises ``FileNotFoundError`` if any of its four parts is missing."""
    version = require_version(spark, path)
    existing = files.list_matching_names(spark, version.folder, "*")
    missing = [part for part in (_SETTINGS_FILE, *_TABLES) if part not in existing]
    if missing:
        raise FileNotFoundError(f"the bundle at {path} lacks: {', '.join(missing)}")

    def read_bundle_table(name: str) -> DataFrame:
        schema = StructType.fromJson(version.details["schemas"][name])
        return spark.read.schema(schema).parquet(
            files.escape_glob(f"{version.folder}/{name}")
        )

    raw_settings = files.read_json(spark, f"{version.folder}/{_SETTINGS_FILE}")
    settings = Settings(**{**raw_settings, "levels": tuple(raw_settings["levels"])})
    return Bundle(settings, *[read_bundle_table(name) for name in _TABLES])
