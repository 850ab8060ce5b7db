"""Parquet tables whose writes can be retried after a failure without data loss or duplicates.

Each write goes to a new directory and is committed by a marker file. Nothing is overwritten or
deleted, so a table can be replaced with rows derived from itself and concurrent readers are
unaffected. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonekit.functions.columns import named
from zonekit.storage import StoragePath

MergeFunction = Callable[[DataFrame], DataFrame]

MAX_UNMERGED_COMMITS = 16

_COMMIT_MARKER = "_committed.json"
_COMMIT_FOLDER_PATTERN = re.compile(
    r"_commit=(\d+)-(append|replace|from\d+)-(\w*)-[0-9a-f]+"
)

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    number: int
    mode: str
    tag: str
    folder: str

    @property
    def replaces_from(self) -> int:
        """The earliest commit number this commit supersedes, or its own number for an append."""
        if self.mode == "append":
            return self.number
        return 0 if self.mode == "replace" else int(self.mode.removeprefix("from"))


class Table:
    """A table consisting of its latest full write and all subsequent appends.

    With ``merge``, the table is merge-on-read: each append is a pre-merged change set, such as
    upserts or partial aggregates, so a small change doesn't rewrite a large table. With either
    ``merge`` or ``compact``, once too many commits accumulate, the recent ones are compacted into
    one, sorted by ``cluster_by``. Compaction skips an older commit while it is larger than all
    later commits combined.
    """

    file_format = "parquet"
    options: Mapping[str, str] = {}

    def __init__(
        self,
        folder: StoragePath,
        *,
        partition_by: Sequence[str] = (),
        merge: MergeFunction | None = None,
        compact: bool = False,
        cluster_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.partition_by = list(partition_by)
        self.merge = merge
        self._compact = compact or merge is not None
        self._cluster_by = list(cluster_by)

    @property
    def exists(self) -> bool:
        return bool(self._commits)

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return self._commits[-1].number if self._commits else 0

    @property
    def bookmark(self) -> str | None:
        """The source high-water mark recorded with the latest commit."""
        return self._marker(self._commits[-1])["bookmark"] if self._commits else None

    @property
    def schema(self) -> StructType:
        return self.unmerged().schema

    def locations(self) -> list[str]:
        """Return the active data directories, for use as external table locations."""
        return [str(self.folder / commit.folder) for commit in self._live]

    def has(self, tag: str) -> bool:
        return bool(self._tagged(tag))

    def replace(self, df: DataFrame) -> Self:
        """Replace the table's contents with ``df``."""
        self._commit(df, "replace", "", None)
        return self

    def append(
        self, df: DataFrame, *, tag: str = "", bookmark: str | None = None
    ) -> Self:
        """Append rows unless ``tag`` is already committed."""
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"a tag is made of letters, digits and underscores: {tag!r}"
            )
        if tag and self.has(tag):
            _log.info("%s already has %s", self.folder, tag)
            return self
        self._commit(df, "append", tag, bookmark)
        if self._compact and len(self._live) > MAX_UNMERGED_COMMITS:
            self._fold_recent(bookmark)
        return self

    def read(self) -> DataFrame:
        df = self.unmerged()
        return self.merge(df) if self.merge and len(self._live) > 1 else df

    def unmerged(self) -> DataFrame:
        """Read the active commits without merging, so callers can filter first."""
        return self._scan(self._live)

    def stream(self, schema: StructType) -> DataFrame:
        """Stream rows from all writes. The stream may include duplicate or uncommitted rows."""
        reader = self.folder.spark.readStream.schema(schema).options(**self.options)
        return reader.load(str(self.folder / "_commit=*"), self.file_format)

    def appended(self, tag: str) -> DataFrame:
        """Return the rows appended with ``tag``."""
        return self._scan(self._tagged(tag))

    def superseded(self) -> list[str]:
        """Return the directories of superseded commits, which a retention policy can expire."""
        superseded_commits = sorted(set(self._commits) - set(self._live))
        return [str(self.folder / commit.folder) for commit in superseded_commits]

    def retire_earlier(self, destination: StoragePath) -> None:
        """Move superseded and uncommitted writes from the table directory to ``destination``."""
        active_commits = self._live
        names = {path.rpartition("/")[2] for path in self.folder.glob("_commit=*")}
        for name in filter(
            _COMMIT_FOLDER_PATTERN.fullmatch,
            names - {commit.folder for commit in active_commits},
        ):
            (self.folder / name).move_to(destination / name)
        self._commits[:] = active_commits

    @cached_property
    def _commits(self) -> list[_Commit]:
        markers = self.folder.glob(f"_commit=*/{_COMMIT_MARKER}")
        matches = [
            _COMMIT_FOLDER_PATTERN.fullmatch(marker.split("/")[-2])
            for marker in markers
        ]
        return sorted(
            _Commit(int(match[1]), match[2], match[3], match[0]) for match in matches
        )

    @property
    def _live(self) -> list[_Commit]:
        active_commits = []
        replaced_from = self.version + 1
        for commit in reversed(self._commits):
            if commit.number < replaced_from:
                active_commits.append(commit)
                replaced_from = commit.replaces_from
        return active_commits[::-1]

    def _fold_recent(self, bookmark: str | None) -> None:
        recent_commits = self._live
        sizes = [(self.folder / commit.folder).size() for commit in recent_commits]
        while len(recent_commits) > 2 and sizes[0] > sum(sizes[1:]):
            recent_commits, sizes = recent_commits[1:], sizes[1:]
        df = (
            self.merge(self._scan(recent_commits))
            if self.merge
            else self._scan(recent_commits)
        )
        df = df.orderBy(*self._cluster_by) if self._cluster_by else df.hint("rebalance")
        self._commit(df, f"from{recent_commits[0].replaces_from}", "", bookmark)

    def _tagged(self, tag: str) -> list[_Commit]:
        return [commit for commit in self._commits if commit.tag == tag]

    def _marker(self, commit: _Commit) -> dict:
        return json.loads((self.folder / commit.folder / _COMMIT_MARKER).read_text())

    def _commit(self, df: DataFrame, mode: str, tag: str, bookmark: str | None) -> None:
        commit_no = self.version + 1
        commit = _Commit(
            commit_no,
            mode,
            tag,
            f"_commit={commit_no:06}-{mode}-{tag}-{uuid4().hex[:12]}",
        )
        self._write(df, str(self.folder / commit.folder))
        marker = {"schema": df.schema.jsonValue(), "bookmark": bookmark}
        (self.folder / commit.folder / _COMMIT_MARKER).write_text(json.dumps(marker))
        self._commits.append(commit)
        _log.info("committed %s", self.folder / commit.folder)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.save(
            folder, self.file_format, partitionBy=self.partition_by, **self.options
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._load(
            commits, [str(self.folder / commit.folder) for commit in commits]
        )

    def _load(self, commits: Sequence[_Commit], paths: Sequence[str]) -> DataFrame:
        if not commits:
            raise LookupError(f"nothing has been written to {self.folder}")
        schema = StructType.fromJson(self._marker(commits[-1])["schema"])
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", str(self.folder)
        )
        df = reader.load(list(paths), self.file_format, **self.options)
        return df.select(*map(named, schema.names))


class TableWithQuarantine(Table):
    """A table that quarantines rows with a non-null ``reason``.

    Accepted and quarantined rows are written in one pass and committed together. The reason and
    the ``evidence`` columns, such as the original line, are stored only for quarantined rows.
    """

    def __init__(
        self,
        folder: StoragePath,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        evidence: Sequence[str] = (),
    ):
        super().__init__(folder, partition_by=partition_by)
        self._sort_by = list(sort_by)
        self._evidence = list(evidence)

    def locations(self) -> list[str]:
        return [f"{location}/_side=accepted" for location in super().locations()]

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, including the reason and ``evidence`` columns."""
        return self._side(self._live, "quarantine")

    def screened(self, tag: str | None = None) -> DataFrame:
        """Return both accepted and quarantined rows, optionally only those appended with ``tag``."""
        return super()._scan(self._tagged(tag) if tag else self._live)

    def _write(self, df: DataFrame, folder: str) -> None:
        is_rejected = F.col("reason").isNotNull()
        labeled_df = df.withColumns(
            {
                "_side": F.when(is_rejected, "quarantine").otherwise("accepted"),
                **{name: F.when(is_rejected, F.col(name)) for name in self._evidence},
            }
        )
        if self._sort_by:
            labeled_df = labeled_df.sortWithinPartitions(
                "_side", *self.partition_by, *self._sort_by
            )
        labeled_df.write.partitionBy("_side", *self.partition_by).parquet(folder)
        for side in ("accepted", "quarantine"):
            (StoragePath(self.folder.spark, folder) / f"_side={side}").make_folder()

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._side(commits, "accepted").drop("reason", *self._evidence)

    def _side(self, commits: Sequence[_Commit], side: str) -> DataFrame:
        paths = [
            str(self.folder / commit.folder / f"_side={side}") for commit in commits
        ]
        return self._load(commits, paths)
