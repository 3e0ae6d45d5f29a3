"""Decode folders of raw workbooks once into a cell table that audits and rebuilds can reuse."""

from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.schemas import STRING, make_struct
from yieldgap.sources import inbox
from yieldgap.sources.scratch import workspace
from yieldgap.sources.store import Store, Table, Version

DECODED = Table("decoded_workbooks", inbox.DECODED_SCHEMA)
UNREADABLE_WORKBOOKS = Table(
    "unopened_workbooks",
    make_struct(index_id=STRING, file_name=STRING, open_error=STRING),
)


def decode_folders(
    root: str, output_store: Store, naming: NamingConvention = DEFAULT_NAMING
) -> Version:
    """Publish the cells of all earnings and rate workbooks under ``root``, and list the unreadable workbooks."""
    draft = output_store.current().draft()
    with workspace(output_store.spark) as materialize:
        workbooks = materialize(
            inbox.list_inbox(output_store.spark, root).filter(
                naming.is_earnings() | naming.is_rates()
            )
        )
        draft.write(DECODED, inbox.decode_workbooks(workbooks, naming))
    draft.write(
        UNREADABLE_WORKBOOKS, inbox.select_unreadable_files(draft.read(DECODED))
    )
    return draft.publish()
