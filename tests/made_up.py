"""Source table builders for tests. All rows are synthetic, including deliberately invalid ones."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from demandcast.sources.inputs import SOURCE_SCHEMAS
from demandcast.sources.warehouse import Warehouse

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

_AGENCIES = (
    *("PARKS", "PARKS", "parks", "TAX", "TAX ", "3-1-1", "CITY311", "ÉCLUSE", "", None),
    *(
        "MARSHAL'S OFFICE OF SPECIAL ENFORCEMENT",
        "MARSHALâ€™S OFFICE OF SPECIAL ENFORCEMENT",
    ),
)
_TYPES = (
    *("Noise - Loud", "NOISE - LOUD!", "Café", "\N{KELVIN SIGN}iosk"),
    *("a\tb", "  ", "", "😀", "～", None),
)
_ZIPS = (
    "00501",
    "10001",
    " 10002 ",
    "10003-1234",
    "10004",
    "10005",
    "10006",
    "10007",
    "10008",
)
_INVALID_ZIPS = (
    "501",
    "10001\n",
    "\t10001",
    "10001-12",
    "١٠٠٠١",
    "99999",
    "N/A",
    "",
    None,
)
_ADDRESSES = ("1 Main St", "1 MAIN ST", "1 Main St ", "2 Elm St", "", None)
_LOAD_DELAY_DAYS = (-3, 1, 2, 7, 8, 29, 500)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_request(
    key: int | None, created: datetime | str | None, agency="PARKS", **overrides
) -> dict:
    """Build a service request row. Omitted columns without a default are null."""
    created = at(created) if isinstance(created, str) else created
    row = {
        "unique_key": key,
        "created_date": created,
        "agency": agency,
        "complaint_type": "Noise",
    }
    return {**row, **overrides}


def to_arrow_table(name: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Convert source rows (mappings or tuples in schema order) to an Arrow table."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def to_dataframe(
    spark: SparkSession, name: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows using the source table's schema."""
    return spark.createDataFrame(to_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def deliver(source: Path | str, name: str, rows: Sequence[Mapping | tuple]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(source, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(source: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every source table, empty unless ``tables`` has rows for it."""
    for name in SOURCE_SCHEMAS:
        deliver(source, name, tables.get(name, ()))
    return str(source)


def delete_last_commit(warehouse: Warehouse, stream: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(
        warehouse.path("checkpoints", stream).removeprefix("file:"), "commits"
    )
    last_batch_id = max(commits_dir.glob("[0-9]")).name
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()


def make_edge_case_tables() -> dict[str, list]:
    """Generate deterministic edge-case data for all source tables."""
    rng = random.Random(7)
    return {
        "service_requests": _make_random_requests(rng) + _make_edge_case_requests(),
        "request_feed": _make_messages(rng),
        "holiday_events": _make_holidays(),
        "zip_census": _make_census_rows(),
        "agency_predictions": _make_predictions(rng),
        "training_runs": _make_training_runs(),
        "training_iterations": _make_training_iterations(),
        "training_facts": _make_training_facts(),
        "validation_facts": _make_validation_facts(),
    }


def _make_random_requests(rng: random.Random) -> list[dict]:
    """Generate requests from October 2018 to April 2021.

    The data is skewed: one (agency, complaint type, address) key holds a third of the rows.
    """
    rows = []
    for i in range(6_000):
        # Increase demand over time so there are level shifts to detect.
        created = at("2018-10-03") + timedelta(
            seconds=int(930 * 86_400 * rng.random() ** 0.7)
        )
        closed = created + timedelta(minutes=int(rng.expovariate(1 / 3_000)) - 100)
        is_hot_key = i % 3 == 0
        row = make_request(
            rng.choice([i] * 20 + [i - 1, None]),
            None if i % 97 == 0 else created,
            "HOT" if is_hot_key else rng.choice(_AGENCIES),
            closed_date=rng.choice(
                [closed] * 20 + [None, at("1969-12-31"), at("2099-01-01")]
            ),
            complaint_type="Noise" if is_hot_key else rng.choice(_TYPES),
            incident_zip=rng.choice(_ZIPS * 3 + _INVALID_ZIPS),
            incident_address=(
                "1 Main St" if is_hot_key else rng.choice((*_ADDRESSES, f"{i} Oak"))
            ),
            borough=rng.choice(("North", "South", None)),
            channel=rng.choice(("WEB", "PHONE")),
            loaded_at=rng.choice([None, created + DAY * rng.choice(_LOAD_DELAY_DAYS)]),
        )
        rows += [row] * rng.choice([1] * 30 + [2, 5])
    return rows


def _make_edge_case_requests() -> list[dict]:
    start = at("2020-02-28T23:00")
    # Gaps of just under and exactly one day, with duplicate keys within and across episodes.
    reports = [
        (1, start),
        (1, start),
        (None, start + HOUR),
        (1, start + HOUR + DAY - TICK),
    ]
    reports += [(1, start + HOUR + 2 * DAY - TICK), (2, start + HOUR + 2 * DAY)]
    return [
        *[
            make_request(key, timestamp, "EDGE", incident_address="9 Pier")
            for key, timestamp in reports
        ],
        make_request(-5, start, "EDGE", closed_date=start - TICK),
        make_request(
            2**62, start, "EDGE", closed_date=start + HOUR - TICK, loaded_at=start
        ),
        make_request(9_001, None, "UNDATED"),
        make_request(9_002, start, "UNTYPED", complaint_type=None),
        make_request(9_003, "2018-09-30T23:59:59.999999", None),
        make_request(None, None, None, complaint_type=None),
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    def make_payload(**overrides: object) -> str:
        defaults = {
            "created_date": "2021-04-01T04:10:00Z",
            "agency": "3-1-1",
            "complaint_type": "É b",
        }
        return json.dumps({**defaults, **overrides})

    payloads = [
        *(
            make_payload(),
            make_payload(closed_date="2021-04-03T00:00:00Z"),
            make_payload(closed_date=None),
            " {}\n",
        ),
        *(
            make_payload(agency=7, complaint_type={"a": [1, True]}),
            make_payload(extra={"created_date": "x"}),
        ),
        *('{"agency":"A","agency":"B","Agency":"C"}', '{"agency":"A","agency":null}'),
        *(
            None,
            "",
            "null",
            "[{}]",
            '"text"',
            make_payload()[:-1],
            make_payload() + "x",
            "{}{}",
            "{'a':1}",
        ),
        *(
            make_payload(created_date=value)
            for value in ("2021-02-30T00:00:00Z", "2021-04-01", "", 5)
        ),
        *(
            make_payload(closed_date=value)
            for value in ("2021-04-01T24:00:00Z", "2021-04-01T04:10:00Z\n")
        ),
    ]
    keys = [None, 1, 1, 1, *range(20, 40), *range(70_000, 70_010)]
    return [
        (i, rng.choice(keys), at("2021-05-01") + DAY * rng.randrange(12), payload)
        for i, payload in enumerate(payloads * 8)
    ]


def _make_holidays() -> list[tuple]:
    annual_holidays = [
        row
        for year in range(2018, 2022)
        for row in (
            ("US", "Winter", date(year, 12, 25), 3, 5),
            ("US", "year end", date(year, 12, 29), 2, 2),
            ("US", "Midsummer", date(year, 7, 4), 2, None),
            ("US", "Parade", date(year, 7, 4), None, 9),
            ("us", "Elsewhere", date(year, 5, 5), 1, 1),
        )
    ]
    return [
        *annual_holidays,
        *annual_holidays[:2],
        ("US", None, date(2020, 3, 3), 1, 1),
        ("US", "Été", date(2020, 8, 1), -1, 3),
        ("US", "Never", date(2020, 9, 1), -2, -2),
        ("US", "Undated", None, 1, 1),
        ("US", "Endless", date(2021, 4, 1), 0, 2**63 - 1),
        (None, "Nowhere", date(2020, 1, 15), 0, 0),
    ]


def _make_census_rows() -> list[tuple]:
    populations = (10, 2_000, 0, None, 500, 700, 900, 40, 60, 80)
    incomes = (3.0, 1.0, 2.0, 2.0, None, 3.0, 3.0, 9.0, 0.5, 4.0)
    zip_codes = ["00501", *map(str, range(10_001, 10_010))]
    records = zip(zip_codes, populations, incomes)
    return [
        (zip_code, population, 5, income, 30.0)
        for zip_code, population, income in records
    ]


def _make_predictions(rng: random.Random) -> list[tuple]:
    runs = [
        ("r1", "a", "2021-05-01"),
        ("r2", "a", "2021-05-02"),
        ("r2", "b", "2021-05-02"),
    ]
    runs += [("r3", "b", "2021-05-02")]
    rows = [
        (
            agency,
            day,
            prediction,
            run_id,
            model,
            "v1.0",
            f"{model}_v1_0",
            "LINEAR_REG",
            at(run_date),
        )
        for run_id, model, run_date in runs
        for agency in ("HOT", "PARKS", "UNDATED", "UNKNOWN", "")
        for day in [date(2018, 9, 1), *(date(2021, 1, 1) + DAY * n for n in range(125))]
        for prediction in [
            rng.choice([None, 2.0, round(rng.gauss(2, 2), 3), rng.random()])
        ]
        if rng.random() < 0.4
    ]
    return rows + rows[::9]


def _make_training_runs() -> list[tuple]:
    earlier = at("2021-01-01")
    later = at("2021-02-01")
    hyperparams = {"max_iterations": 5, "learn_rate": 0.1, "early_stop": False}
    return [
        ("r1", "a", "v1.0", "T", "prod", "week", ["y"], hyperparams, earlier),
        ("r2", "a", "v1.0", "T", None, None, None, None, later),
        ("r2", "a_v1", "0", "T", "dev", "day", ["é", None, 'q"'], {}, later),
        ("r0", "b", "v1.0", "T", "dev", "day", [], hyperparams, later),
        ("r1", "new", "v2.0.1", "T", "", None, ["y", "z"], hyperparams, earlier),
    ]


def _make_training_iterations() -> list[tuple]:
    return [
        ("r2", "a_v1_0", 3, None, None, 0.1, None),
        ("r2", "a_v1_0", 1, 2.0, 1.5, 0.1, 10),
        ("r2", "a_v1_0", 2, 1e-12, 1.5, None, 20),
        ("r1", "new_v2_0_1", 1, 1e21, None, 0.3, None),
        ("r9", "unlisted", 1, 1.0, 1.0, 0.1, 5),
    ]


def _make_training_facts() -> list[tuple]:
    histories = [
        '[{"iteration":2,"loss":1,"eval_loss":null},{"loss":0.5,"iteration":1,"other":[1]}]',
        '[{"iteration":1.5,"loss":"0.5","eval_loss":"NaN","learning_rate":[1],"duration_ms":7}]',
        '[1,null,{},[{"iteration":1}],"{\\"iteration\\":9}",{"iteration":3}]',
        *(None, "", "[]", '{"iteration":1}', '[{"iteration":1}', '[{"iteration":1}] x'),
    ]
    hyperparams = ('{"max_iterations":50}', '{"max_iterations":"50"}', "{", "{}")
    model_names = ("a", "b", "c", "c", "d", "e", "f", "g", "h")
    rows = [
        (
            *(f"old{i}" if i % 3 else None, name, "v1.0", f"{name}_v1_0", "T", "prod"),
            *(
                "day",
                '["z"]' if name == "h" else '["y"]',
                hyperparams[i % 4],
                2,
                history,
            ),
            at("2020-01-01") + DAY * i,
        )
        for i, (name, history) in enumerate(zip(model_names, histories))
    ]
    return rows + rows[2:5]


def _make_validation_facts() -> list[tuple]:
    metrics = [
        ("a", '{"mean_absolute_error":1.5,"r2_score":-0.5}'),
        ("a", None),
        ("c", '{"mean_absolute_error":1.5}'),
        ("d", '{"mean_absolute_error":2,"r2_score":"Infinity"}'),
        ("e", '{"mean_absolute_error":"1","r2_score":0.5}'),
        ("f", '{"mean_absolute_error":0.1'),
        ("h", '{"mean_absolute_error":9.0}'),
        ("untrained", "{}"),
    ]
    timestamp = at("2020-06-01")
    return [
        (None, name, "v1.0", f"{name}_v1_0", "T", payload, timestamp)
        for name, payload in metrics
    ]
