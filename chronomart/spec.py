"""Configuration and standard column names for SCD Type 2 history tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

# Written by the loader on every extract row.
ROW_ID = "row_id"
RUN_TS = "run_ts"

# Added by staging.
CHANGE_HASH = "change_hash"

# Stored on every version. `valid_from` is inclusive; `valid_to` is exclusive and null for open versions.
VERSION_ID = "version_id"
UPDATED_AT = "updated_at"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"

# The operation column of a change set, and its values.
CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

ChangeRule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for the SCD Type 2 history of a keyed table.

    Attributes:
        keys: The business key columns.
        tracked: Columns in which a change creates a new version; defaults to all. Changes to other columns
            neither create a version nor overwrite one.
        untracked: Columns that are stored but excluded from change detection.
        unordered: Array columns that are compared without regard to element order.
        surrogate_key: Name of the optional surrogate key, a gapless bigint sequence starting at 1.
        current_flag: Name of the optional flag column, which is 'Y' for open versions and 'N' for closed ones.
        close_missing: Whether to treat keys missing from an extract as deleted. Disable it for extracts that
            may be incomplete.
        version_time: A source column, such as a modified-at timestamp, to use as the effective time instead of
            the run timestamp. A row then counts as changed when that time is later than its open version's
            start. Deletes, and rows where the column is null, still use the run timestamp.
        changed: A custom change predicate. It receives the open version and the new row as structs, as in
            `lambda old, new: new["price"] > old["price"]`. A null result means unchanged.
        check_times: Whether to reject a run that would close a version at or before its start, or open one
            before the key's latest end time.
    """

    keys: Sequence[str]
    tracked: Sequence[str] | None = None
    untracked: Sequence[str] = ()
    unordered: Sequence[str] = ()
    surrogate_key: str | None = None
    current_flag: str | None = "current_flag"
    close_missing: bool = True
    version_time: str | None = None
    changed: ChangeRule | None = None
    check_times: bool = False

    def __post_init__(self) -> None:
        for setting in ("keys", "tracked", "untracked", "unordered"):
            if isinstance(getattr(self, setting), str):
                raise TypeError(
                    f"{setting} must be a list of column names, not one string"
                )
        if not self.keys:
            raise ValueError("a history needs at least one key column")

    @property
    def compares_values(self) -> bool:
        """Whether change detection compares tracked values instead of using a timestamp or custom predicate."""
        return not (self.changed or self.version_time)

    @property
    def key_column(self) -> list[str]:
        """The surrogate key as a list of no or one name, to splice into column lists."""
        return [self.surrogate_key] if self.surrogate_key else []

    @property
    def flag_column(self) -> list[str]:
        """The current flag name as a list, empty if unset, for unpacking into column lists."""
        return [self.current_flag] if self.current_flag else []

    @property
    def validity_columns(self) -> list[str]:
        return [UPDATED_AT, VALID_FROM, VALID_TO, *self.flag_column]

    @property
    def bookkeeping_columns(self) -> list[str]:
        return [CHANGE_TYPE, *self.key_column, VERSION_ID, *self.validity_columns]

    def require_free_names(self, columns: Iterable[str]) -> None:
        """Raise ValueError if any source column name conflicts with a history metadata column."""
        reserved_names = {name.lower() for name in self.bookkeeping_columns}
        conflicts = [name for name in columns if name.lower() in reserved_names]
        if conflicts:
            raise ValueError(
                f"rename the source columns {', '.join(conflicts)}: the history uses these names itself"
            )

    def source_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the source columns in `columns`, including the business key."""
        return [name for name in columns if name not in self.bookkeeping_columns]

    def history_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the ordered column names of a history table for the source columns in `columns`."""
        return [
            *self.key_column,
            *self.source_columns(columns),
            VERSION_ID,
            *self.validity_columns,
        ]

    def compared_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the columns used for change detection on rows with the given `columns`."""
        candidates = (
            self.source_columns(columns) if self.tracked is None else self.tracked
        )
        return [
            name for name in candidates if name not in (*self.keys, *self.untracked)
        ]
