"""Table backup and restore, so that a lost table does not have to be re-extracted."""

from tillhouse.sources.tables import Table


def copy_table(source: Table, destination: Table) -> None:
    """Overwrite `destination` with a deep copy of `source` that shares no files with it.

    Use this to create a backup, or swap the arguments to restore one. Consumer offsets are copied with
    the rows, so a table restored into the same load catches up on the changes it missed. Offsets are
    scoped to their load and are ignored in any other.
    """
    if not source.exists():
        raise FileNotFoundError(f"There is no table at {source.path}.")
    destination.replace(source.read(), source.marks, clustered=True)
