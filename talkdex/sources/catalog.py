"""The persistent episode catalog, also the work queue for the download and transcription jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, split, when

from talkdex import schemas
from talkdex.functions.episodes import is_pending, transcript_bytes, transcript_hash
from talkdex.operators.keyed import Transform, make_key_filter
from talkdex.operators.patches import apply_patches, get_latest_patches, stamp_schema
from talkdex.sources.filesystem import Location
from talkdex.sources.tables import CompactingTable

_STAMPED_EPISODES_SCHEMA = ", ".join(
    [schemas.EPISODES, *map(stamp_schema, schemas.PATCHES)]
)
_SEED_POINTER = "_adopted_from"


class Catalog:
    """An append-only episode table with a separate patch table for each progress column.

    Writes append only their own rows and read only the catalog's ids. Patches are merged on read
    until ``compact`` merges them permanently. Inserts, download patches and transcript patches use
    separate directories, so one writer of each kind can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        pointer = Location(spark, f"{self.path}/{_SEED_POINTER}")
        seed_path = pointer.read().decode() if pointer.exists() else None
        self._episodes = CompactingTable(
            spark, f"{self.path}/episodes", _STAMPED_EPISODES_SCHEMA, seed_path
        )
        self._patches = {
            column: CompactingTable(spark, f"{self.path}/patches/{column}", schema)
            for column, schema in schemas.PATCHES.items()
        }

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, episodes_path: str) -> Catalog:
        """Initialize a catalog from a Parquet table of episodes without copying or modifying it."""
        seed = Location(spark, episodes_path)
        if not seed.exists():
            raise FileNotFoundError(f"no table of episodes at {episodes_path}")
        if cls(spark, path).exists():
            raise FileExistsError(f"there is a catalog at {path} already")
        Location(spark, f"{path}/{_SEED_POINTER}").create(seed.qualified().encode())
        return cls(spark, path)

    def exists(self) -> bool:
        """Return whether the catalog has been initialized by ``adopt`` or an insert."""
        return self._episodes.exists()

    def read(self) -> DataFrame:
        """Return the current state of the catalog, one row per episode."""
        return self._patched().select(*schemas.EPISODE_COLUMNS)

    def read_some(self, episode_ids: DataFrame) -> DataFrame:
        """Read episodes matching ``episode_ids`` on ``episode_id``, without shuffling the rest."""
        return self._patched(make_key_filter(episode_ids, "episode_id")).select(
            *schemas.EPISODE_COLUMNS
        )

    def read_marking_new(self, episode_ids: DataFrame | None = None) -> DataFrame:
        """Read episodes with an ``is_new`` flag for rows inserted since ``adopt`` or ``compact``.

        ``episode_ids`` optionally filters the result, as in ``read_some``.
        """
        key_filter = (
            (lambda df: df)
            if episode_ids is None
            else make_key_filter(episode_ids, "episode_id")
        )
        is_new = coalesce(col("batch") > self._episodes.base_version(), lit(False))
        return self._patched(key_filter).select(
            *schemas.EPISODE_COLUMNS, is_new.alias("is_new")
        )

    def progress(self) -> DataFrame:
        """Read episodes with completed transcripts blanked, so backlog queries shuffle no text."""
        blanked = when(is_pending(), col("transcription")).otherwise("")
        return self._with_transcripts_as(blanked).select(*schemas.EPISODE_COLUMNS)

    def transcript_hashes(self) -> DataFrame:
        """Return each episode's ``text_hash`` and ``text_bytes`` without shuffling transcripts."""
        hashed = self._with_transcripts_as(
            concat_ws(" ", transcript_hash(), transcript_bytes())
        )
        hash_and_size = split("transcription", " ").cast("array<long>")
        return hashed.select(
            "episode_id",
            hash_and_size[0].alias("text_hash"),
            hash_and_size[1].alias("text_bytes"),
        )

    def ids(self) -> DataFrame:
        """Return all episode ids."""
        return self._episodes.read().select("episode_id")

    def insert_new(self, episodes: DataFrame) -> DataFrame:
        """Insert and return the ``episodes`` not already in the catalog. Expects one row per id.

        Existing rows are never updated, so repeating an insert cannot reset an episode's progress.
        """
        new_episodes = episodes.join(self.ids(), "episode_id", "left_anti")
        version_cols = set(schemas.column_names(_STAMPED_EPISODES_SCHEMA)) - set(
            schemas.EPISODE_COLUMNS
        )
        inserted = self._episodes.append(
            new_episodes.withColumns(dict.fromkeys(version_cols, lit(None)))
        )
        return inserted.select(*schemas.EPISODE_COLUMNS)

    def patch(
        self, column: str, patches: DataFrame, ids_known: bool = False
    ) -> DataFrame:
        """Append and return each episode's latest patch to ``downloaded`` or ``transcription``.

        The most recently sent patch wins regardless of write order, so replays are idempotent.
        Patches for unknown ids are dropped so they cannot affect an episode inserted later. Set
        ``ids_known`` to skip this lookup when the ids already came from the catalog.
        """
        latest_patches = get_latest_patches(patches, column)
        if not ids_known:
            latest_patches = latest_patches.join(self.ids(), "episode_id")
        return self._patches[column].append(latest_patches).drop("batch")

    def compact(self) -> None:
        """Merge patches into the episode table so reads need no join. Pause writers first."""
        self._episodes.replace(self._patched().sortWithinPartitions("episode_id"))
        for table in self._patches.values():
            if table.exists():
                table.replace(table.read().limit(0))

    def retired_folders(self) -> list[str]:
        """List directories left by compaction or interrupted jobs that are safe to delete."""
        tables = [self._episodes, *self._patches.values()]
        return [folder for table in tables for folder in table.retired_folders()]

    def log_path(self, name: str) -> str:
        """Return the path of this catalog's job log table ``name``."""
        return f"{self.path}/logs/{name}"

    def _with_transcripts_as(self, replacement: Column) -> DataFrame:
        def replace_transcription(df: DataFrame) -> DataFrame:
            has_transcription = "transcription" in df.columns
            return (
                df.withColumn("transcription", replacement) if has_transcription else df
            )

        return self._patched(replace_transcription)

    def _patched(self, preprocess: Transform = lambda df: df) -> DataFrame:
        episodes = preprocess(self._episodes.read())
        for column, table in self._patches.items():
            if table.exists():
                episodes = apply_patches(episodes, preprocess(table.read()), column)
        return episodes
