"""In-memory reference registry that applies change feed writes sequentially."""

from collections.abc import Iterator

from runledger.schema import BIGINT, CHANGE_FEEDS, Table
from runledger.sources.normalized import NORMALIZED_LAYOUT
from tests import brute_force
from tests.brute_force import get_key

TABLES = NORMALIZED_LAYOUT.tables
CONSTRAINT_COLUMN_PAIRS = [
    ("start_time", "end_time"),
    ("deployed_at", "retired_at"),
    ("compared_with", "deployment_id"),
]


class SerialReplay:
    """Replay writes into `rows` (by table and key) and record outcomes in `log`. Generated IDs are tuples."""

    def __init__(self, stored: dict[str, list[dict]]):
        tables = brute_force.normalize_tables(stored).items()
        self.rows = {
            name: {get_key(row, TABLES[name].key): row for row in rows}
            for name, rows in tables
        }
        self.log = []
        for feed in CHANGE_FEEDS:
            for write in brute_force.parse_ordered_writes(stored[feed]):
                self._changes = {}
                self._apply(write | {"write_id": (feed, write["write_id"])})
                entries = [
                    (name, _format_key(key), action)
                    for (name, key), action in self._changes.items()
                ]
                for entry in entries or [(write["table_name"], None, "refused")]:
                    self.log.append((feed, write["write_id"], *entry))

    def _apply(self, write: dict) -> None:
        table = TABLES.get(write["table_name"])
        operation = write["write_kind"]
        fields = write["fields"]
        if table is None or fields is None:
            return
        rows = self.rows[table.name]
        incoming_row = brute_force.build_inserted_row(table, write)
        key = tuple(
            (
                brute_force.parse(fields.get(column), BIGINT)
                if column == "snapshot_id"
                else fields.get(column)
            )
            for column in table.key
        )
        if operation == "insert" and get_key(incoming_row, table.key) not in rows:
            self._put(table, incoming_row, set(table.columns), fields, "inserted")
        elif operation == "update" and key in rows:
            updates = {
                c: incoming_row[c]
                for c in table.columns
                if c in fields and c not in table.key
            }
            self._put(table, rows[key] | updates, set(updates), fields, "updated")
        elif operation == "delete" and key in rows:
            self._delete(table.name, key)

    def _put(
        self, table: Table, row: dict, written_columns: set, fields: dict, action: str
    ) -> None:
        if not any(self._faults(table, row, written_columns, fields)):
            self.rows[table.name][get_key(row, table.key)] = row
            self._changes[table.name, get_key(row, table.key)] = action

    def _faults(
        self, table: Table, row: dict, written_columns: set, fields: dict
    ) -> Iterator:
        new_values = {column: row[column] for column in written_columns}
        yield written_columns.intersection(
            brute_force.find_malformed_columns(table, fields)
        )
        yield brute_force.violates_not_null(table, row)
        yield brute_force.find_invalid_enum_values(
            table, new_values
        ) or brute_force.is_out_of_range(new_values)
        for columns in CONSTRAINT_COLUMN_PAIRS:
            if written_columns.intersection(columns) and set(columns) <= set(row):
                yield brute_force.violates_row_constraint(
                    {column: row[column] for column in columns}
                )
        for foreign_key in table.foreign_keys:
            parent_key = get_key(row, foreign_key.columns)
            if (
                written_columns.intersection(foreign_key.columns)
                and None not in parent_key
            ):
                yield parent_key not in self.rows[foreign_key.parents[0]]
        for column in written_columns.intersection(table.unique_columns):
            matching_keys = (
                key
                for key, other in self.rows[table.name].items()
                if other[column] == row[column]
            )
            yield set(matching_keys) - {get_key(row, table.key)}

    def _delete(self, table_name: str, key: tuple) -> None:
        del self.rows[table_name][key]
        self._changes[table_name, key] = "deleted"
        for child in TABLES.values():
            for foreign_key in (
                fk for fk in child.foreign_keys if fk.parents == (table_name,)
            ):
                rows, first_column = self.rows[child.name], foreign_key.columns[0]
                for child_key in [
                    child_key
                    for child_key, row in rows.items()
                    if row[first_column] == key[0]
                ]:
                    if get_key(rows[child_key], foreign_key.columns) != key:
                        continue
                    if foreign_key.set_null:
                        rows[child_key] = rows[child_key] | dict.fromkeys(
                            foreign_key.columns
                        )
                        self._changes[child.name, child_key] = "unlinked"
                    else:
                        self._delete(child.name, child_key)


def _format_key(key: tuple) -> str:
    return "|".join(
        f"#{part[1][1]}" if isinstance(part, tuple) else str(part) for part in key
    )
