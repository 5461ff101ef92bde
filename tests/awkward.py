"""Generate a small random registry with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. The data
is skewed: a third of the snapshots belong to one run, and a third of the runs to one model and
one user. All data, including the password hashes and the corrupted payloads, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from runledger import schema
from runledger.schema import DELETABLE_ENTITIES, ENTITIES, TABLES, TARGET_TABLES
from runledger.sources.normalized import CATALOG_TABLES, NORMALIZED_LAYOUT
from tests.brute_force import normalize_tables
from tests.building import fill_missing_columns, make_uuid

ID_COLUMNS = [
    "user_id",
    "model_id",
    "dataset_id",
    "run_id",
    "artifact_id",
    "deployment_id",
]
STORED_ID_COUNTS = dict(zip(ID_COLUMNS, [12, 9, 7, 160, 70, 110]))
ROW_COUNTS = {
    "model_version": 90,
    "dataset_version": 30,
    "hyperparameter": 800,
    "evaluation_metric": 1_200,
    "dataset_used": 260,
    "user_link": 90,
}

NAMES = [
    "alpha",
    "alpha ",
    "Alpha",
    'a, "b"',
    "line\nbreak",
    "\U0001f600",
    "\uff5e",
    "",
]
VERSIONS = ["v1.0.0", "v1.2.0", "v1.10.0", "v01.2.0", "V1.2.0", "v2.0.0\n"]
SCORES = ["0", "0.5", "0.5001", "0.52", "0.7999", "0.8", "0.9", "0.9001", "1"]
LOSSES = ["0", "0.1", "0.1001", "0.2", "0.3", "0.6", "2.5"]
# These dates cover both daylight saving time transitions in New York, as well as month ends.
DAYS = [
    datetime(2025, *day) for day in [(2, 28), (3, 8), (3, 9), (3, 10), (9, 30), (11, 2)]
]
OFFSETS = [
    timedelta(minutes=m) for m in (0, 30, 60, 90, 120, 150, 180, 360, 1410, 1440)
]
HYPERPARAMETER_SAMPLES = {
    "learning_rate": (
        "float",
        [
            "1e-3",
            "0.001",
            " .01 ",
            "5.E-2",
            "+0.1",
            "0.0009999",
            "-1",
            "0",
            "0.3",
            "NaN",
            "1e-3f",
        ]
        + ["1e12", "0.0000005", "0.02\n"],
    ),
    "batch_size": ("int", ["32", " 64", "32.0", "+8", "9223372036854775808"]),
    "optimizer": ("string", ["adam", "Adam", ""]),
    "shuffle": ("bool", ["TRUE", "false", "yes"]),
    "dropout": ("float", ["0.1", "0,5", "1e999"]),
    "a|b": ("text", ["1"]),
}
SERVER_CONFIGS = [
    '{"provider": "one", "region": "north", "instance": "small", "replicas": 2}',
    ' {"provider": "one ", "region": null, "instance": 7, "replicas": "2"}\n',
    '{"Provider": "one", "replicas": 2.0, "extra": {"provider": "two"}}',
    '{"provider": "", "region": ["north"], "replicas": 2147483648}',
    '{"provider": "\\u00e9", "replicas": -3}',
    '{"provider": "one"} and more',
    '{"provider": "one", "reg',
    '[{"provider": "one"}]',
    "{'provider': 'one'}",
    'rack "4",\r\nslot\\2',
    "",
]
EDGE_CASE_STRINGS = [
    "",
    " 7 ",
    "07",
    "1.00004",
    "1.00005",
    "-0.00004",
    "87.5",
    "1e-1",
    "TRUE",
    "y" * 300,
]
EDGE_CASE_STRINGS += [
    "2025-02-29 00:00:00",
    "2025-03-09 02:30:00.5",
    "2025-03-09",
    "Completed ",
    None,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        # Also sample this many ids beyond the stored range, to produce orphaned references.
        self.unknown_ids = 1
        self.tables = TABLES

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values, edge_cases=(), edge_case_rate: float = 0.06):
        return self.random.choice(
            list(edge_cases if edge_cases and self.chance(edge_case_rate) else values)
        )

    def id(self, id_column: str) -> str:
        index = self.random.randrange(STORED_ID_COUNTS[id_column] + self.unknown_ids)
        return make_uuid(ID_COLUMNS.index(id_column), 0 if self.chance(0.3) else index)

    def time(self) -> datetime:
        return (
            self.pick(DAYS)
            + self.pick(OFFSETS)
            + timedelta(microseconds=self.pick([0, 0, 1]))
        )

    def value(self, table: str, field: schema.Field, row: dict):
        name = field.name
        if field.nullable and self.chance(0.2):
            return None
        if name in ID_COLUMNS or name == "compared_with":
            return self.id(name if name in ID_COLUMNS else "deployment_id")
        if name == "object_id":
            return self.id(row["object_type"].removesuffix("s") + "_id")
        if name in ("data_type", "value"):
            data_type, values = HYPERPARAMETER_SAMPLES[row["parameter_name"]]
            return (
                self.pick([data_type], ["string"])
                if name == "data_type"
                else self.pick(values)
            )
        if name in ("end_time", "retired_at"):
            start = row.get("start_time") or row["deployed_at"]
            return start + self.pick(
                OFFSETS, [timedelta(days=3), timedelta(seconds=-1)], 0.15
            )
        if name == "file_types":
            entries = range(self.pick([0, 1, 3]))
            return [self.pick(["log", "onnx"], [None, "", "LOG"], 0.3) for _ in entries]
        if (table, name) == ("training_run", "status") and self.chance(0.8):
            return self.pick(
                ["Completed", "Completed", "Completed", "Failed", "Failed"]
            )
        if field.allowed:
            allowed = field.allowed
            enum_values = (
                allowed.get(row["object_type"], ["Owner"])
                if field.allowed_by
                else allowed
            )
            return self.pick(
                enum_values[: 2 if table == "model" else 5],
                [enum_values[0].upper(), ""],
            )
        return self.plain_value(field)

    def plain_value(self, field: schema.Field):
        by_name = {
            "object_type": lambda: self.pick(schema.LINK_ROLES, ["users"]),
            "version_no": lambda: self.pick(VERSIONS[:3], VERSIONS[3:], 0.3),
            "parameter_name": lambda: self.pick(
                ["learning_rate", *HYPERPARAMETER_SAMPLES]
            ),
            "snapshot_id": lambda: self.pick(
                range(-5, 2_000), [2**63 - 1, -(2**63), 2**40], 0.02
            ),
            "file_size": lambda: self.pick([1, 2**26, 2**30, 2**62], [0, -(2**26)]),
            "num_rows": lambda: self.pick([10, 100, 5_000, 2**63 - 1], [0, -7], 0.15),
            "email": lambda: f"{self.pick(['a', 'A'])}{self.random.randrange(25)}@example.com",
            "file_path": lambda: f"store/{self.random.randrange(400)}",
        }
        by_type = {
            schema.TIMESTAMP: self.time,
            schema.SCORE: lambda: self.pick(SCORES, ["-0.5", "1.0001", "9.9999"], 0.01),
            schema.LOSS: lambda: self.pick(LOSSES, ["-1", "999999.9999"], 0.03),
            schema.BOOLEAN: lambda: self.chance(0.5),
            schema.INT: lambda: self.pick([3, 4]),
        }
        factory = by_name.get(field.name.replace("version_number", "version_no"))
        return (factory or by_type.get(field.type, lambda: self.pick(NAMES)))()

    def row(self, table: str) -> dict:
        row = {}
        for field in self.tables[table].fields:
            row[field.name] = self.value(table, field, row)
        return row

    def table(self, table: schema.Table) -> list[dict]:
        if table.name in ROW_COUNTS:
            rows = (self.row(table.name) for _ in range(ROW_COUNTS[table.name]))
            return list(
                {
                    tuple(row[column] for column in table.key): row for row in rows
                }.values()
            )
        (key,) = table.key
        ids = (
            make_uuid(ID_COLUMNS.index(key), index)
            for index in range(STORED_ID_COUNTS[key])
        )
        return [{**self.row(table.name), key: row_id} for row_id in ids]

    def add_reruns(self, stored: dict[str, list[dict]]) -> None:
        """Copy an early run's version, hyperparameters and usually datasets to every fourth run."""
        runs = stored["training_run"]
        for rerun in runs[20::4]:
            original = self.pick(runs[:20])
            rerun.update(
                model_id=original["model_id"], version_no=original["version_no"]
            )
            for name in ["hyperparameter", "dataset_used"][: self.pick([2], [1], 0.2)]:
                other_rows = [
                    row for row in stored[name] if row["run_id"] != rerun["run_id"]
                ]
                source_rows = [
                    row for row in other_rows if row["run_id"] == original["run_id"]
                ]
                stored[name] = other_rows + [
                    {**row, "run_id": rerun["run_id"]} for row in source_rows[::-1]
                ]

    def payload(
        self, write_kind: str, table_name: str, stored: dict[str, list[dict]]
    ) -> str | None:
        if write_kind == "delete" and self.tables is not TABLES:
            row = self.pick(stored[table_name], [self.row(table_name)], 0.3)
            values = {column: row[column] for column in self.tables[table_name].key}
        elif write_kind == "delete":
            (key,) = ENTITIES[table_name].key
            values = {
                key: make_uuid(
                    ID_COLUMNS.index(key),
                    self.random.randrange(STORED_ID_COUNTS[key]) + 3,
                )
            }
        else:
            values = self.changes(write_kind, self.tables[table_name], stored)
        fields = {
            column: None if value is None else str(value)
            for column, value in values.items()
        }
        if self.chance(0.2):
            fields[self.pick([*fields, "note"])] = self.pick(EDGE_CASE_STRINGS)
        if self.chance(0.05):
            del fields[self.pick(fields)]
        payload = json.dumps(fields)
        return self.pick(
            [payload], [None, "", payload[:-1], payload + " x", f"[{payload}]", "null"]
        )

    def changes(
        self, write_kind: str, table: schema.Table, stored: dict[str, list[dict]]
    ) -> dict:
        row = self.row(table.name)
        if write_kind == "update" or self.chance(0.1):
            existing = self.pick(stored[table.name][:12])
            row.update({column: existing[column] for column in table.key})
        elif len(table.key) == 1:
            (key,) = table.key
            index = STORED_ID_COUNTS[key] + self.random.randrange(
                STORED_ID_COUNTS[key] // 4 + 8
            )
            row[key] = make_uuid(ID_COLUMNS.index(key), index)
        elif "snapshot_id" in row:
            row["run_id"] = self.pick([row["run_id"]], [make_uuid(9, 9)])
            row["snapshot_id"] = self.pick(["7", "07", "+7", "2001", "2002", "2003"])

        def should_include(field: schema.Field) -> bool:
            if write_kind == "update":
                return field.name in table.key or self.chance(
                    0.8 if field.name == "status" else 0.3
                )
            return not (field.default or field.nullable) or self.chance(0.75)

        return {
            field.name: row[field.name]
            for field in table.writable_fields
            if should_include(field)
        }

    def feed(self, stored: dict[str, list[dict]]) -> list[dict]:
        self.unknown_ids = 5
        requests = [("insert", name) for name in TARGET_TABLES] * 50
        requests += [("insert", "evaluation_metric"), ("insert", "training_run")] * 80
        requests += [("update", "training_run"), ("update", "model_version")] * 120
        requests += [("delete", name) for name in DELETABLE_ENTITIES] * 3 + [
            ("delete", "training_run")
        ] * 25
        return self.writes(requests, stored)

    def catalog_feed(self, stored: dict[str, list[dict]]) -> list[dict]:
        self.tables = NORMALIZED_LAYOUT.tables
        requests = [("insert", name) for name in CATALOG_TABLES] * 45
        requests += [
            (kind, name) for kind in ("insert", "update") for name in self.tables
        ] * 15
        requests += [
            ("update", name) for name in ("users", "model_artifact", "deployment")
        ] * 50
        requests += [("delete", name) for name in self.tables] * 2
        requests += [
            ("delete", name) for name in ("model_version", "dataset_version")
        ] * 8
        return self.writes(requests, normalize_tables(stored))

    def writes(
        self, requests: list[tuple], stored: dict[str, list[dict]]
    ) -> list[dict]:
        self.random.shuffle(requests)
        writes = []
        for index, (write_kind, table_name) in enumerate(requests):
            sent_at = self.time()
            writes.append(
                {
                    "write_id": index - 20,
                    "batch_id": index // 8,
                    "table_name": self.pick(
                        [table_name], [table_name.upper(), "user_link"], 0.02
                    ),
                    "write_kind": self.pick([write_kind], ["upsert"], 0.02),
                    "sent_at": sent_at,
                    "received_at": sent_at
                    + timedelta(seconds=self.pick([0.25, 600, 600.000001])),
                    "payload": self.payload(write_kind, table_name, stored),
                }
            )
        writes += self.random.sample(writes, len(writes) // 10)
        self.random.shuffle(writes)
        return writes


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, including the write feeds."""
    generator = _EdgeCaseGenerator(seed)
    stored = {
        table.name: fill_missing_columns(table.name, generator.table(table))
        for table in schema.STORED_TABLES
    }
    generator.add_reruns(stored)
    feed = generator.feed(stored)
    return {
        **stored,
        "registry_write": feed,
        "catalog_write": generator.catalog_feed(stored),
    }
