"""Synthetic test data, including intentionally malformed rows."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.schemas import BAR_MESSAGE, ENVELOPE_SCHEMA, INPUT_SCHEMAS

MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

# Ten minutes before a new day and week begin, so that even short series cross a chunk and a partition boundary.
START = datetime(2025, 2, 2, 23, 50)

# A local time that does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

EDGE_CASE_SYMBOLS = ["", " PAD ", "lower", 'QUO"TE\\}', "ÜNÏ😀", "Ａ"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def make_close_bars(
    spark: SparkSession, step: timedelta = MINUTE, **series: Sequence[float]
) -> DataFrame:
    """Return one bar per ``step`` for each symbol in ``series``, in random row order."""
    rows = [
        (name, START + i * step, float(close))
        for name, prices in series.items()
        for i, close in enumerate(prices)
    ]
    random.Random(0).shuffle(rows)
    return table(
        spark, rows, "stock_symbol string, timestamp timestamp_ntz, close double"
    )


def history_row(
    bar_id: int, symbol: str, time: datetime, close: float, load: int = 0
) -> tuple:
    prices = [close + 0.11, close + 0.53, close - 0.47, close]
    return (
        bar_id,
        time,
        symbol,
        *prices,
        1000 + bar_id % 977,
        close - 0.02,
        close + 0.03,
        0.25,
        START + timedelta(load),
    )


def bar_json(
    time: datetime | str = START, symbol: str = "AAA", close: float = 100.0, **fields
) -> bytes:
    numeric_fields = {
        name: close + i / 8 for i, name in enumerate(BAR_MESSAGE.numbers)
    } | {"close": close}
    return json.dumps(
        {"timestamp": str(time), "stock_symbol": symbol} | numeric_fields | fields
    ).encode()


def prediction_json(
    time: datetime | str, symbol: str, predicted: float, actual: float
) -> bytes:
    fields = {
        "timestamp": str(time),
        "stock_symbol": symbol,
        "predicted_price": predicted,
        "actual_price": actual,
    }
    return json.dumps(fields).encode()


def messages(
    spark: SparkSession, values: Iterable[bytes | None], first_offset: int = 0
) -> DataFrame:
    rows = [
        (offset, START + offset * SECOND, None, value)
        for offset, value in enumerate(values, first_offset)
    ]
    return table(spark, rows, ENVELOPE_SCHEMA)


def make_decision_stump(
    feature: int, threshold: float, left: float, right: float
) -> list[tuple]:
    """Return the node rows of a decision tree with two leaves. Node IDs are in arbitrary order."""
    root = (9, 1, 0, False, feature, threshold, 4, 7, (left + right) / 2)
    return [
        root,
        (4, 1, 1, True, 0, 0.0, 4, 4, left),
        (7, 1, 1, True, 0, 0.0, 7, 7, right),
    ]


def _generate_bar_times(rng: random.Random) -> dict[str, list[datetime]]:
    """Generate bar timestamps per symbol, including dense, sparse multi-month, pre-epoch and DST-gap series."""
    time = START - timedelta(weeks=30)
    irregular_times = []
    for _ in range(700):
        time += rng.choices(
            [MINUTE, 3 * MINUTE, timedelta(hours=5), timedelta(days=9)], [88, 7, 2, 3]
        )[0]
        irregular_times.append(time)
    return {
        "UNEVEN": irregular_times,
        "DENSE": [START + i * MINUTE for i in range(-250, 450)],
        "WEEKLY": [START - timedelta(weeks=i) for i in range(40, 0, -1)],
        "OLD": [datetime(1969, 12, 31, 23, 45) + i * MINUTE for i in range(30)],
        "SPRING": [DST_GAP_TIME + i * MINUTE for i in range(-40, 40)],
        "LONE": [START],
    } | {
        symbol: [START + i * MINUTE for i in range(3 * index + 2)]
        for index, symbol in enumerate(EDGE_CASE_SYMBOLS)
    }


def _corrupt_row(
    rng: random.Random, row: Sequence, skip_indices: Sequence[int]
) -> list:
    """Copy ``row``, replacing about 1% of values outside ``skip_indices`` with a null or an edge-case number."""
    replacements = [
        rng.choice(EDGE_CASE_NUMBERS) if isinstance(value, float) else None
        for value in row
    ]
    return [
        replacements[i] if i not in skip_indices and rng.random() < 0.01 else value
        for i, value in enumerate(row)
    ]


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list]:
    rows = {name: [] for name in INPUT_SCHEMAS}
    ids = iter(range(10**13, 10**14, 7))

    def add_row(
        table_name: str, row: Sequence, skip_indices: Sequence[int] = (0,)
    ) -> None:
        rows[table_name] += [_corrupt_row(rng, row, skip_indices)] * rng.choices(
            [1, 3], [19, 1]
        )[0]

    def add_message(topic: str, time: datetime, value: bytes) -> None:
        for _ in range(rng.choices([0, 1, 2], [2, 16, 2])[0]):
            delay = rng.choices(
                [rng.randrange(2_000_000) * MICROSECOND, timedelta(hours=9)], [19, 1]
            )[0]
            arrival_time = time if abs(time - START) < timedelta(days=1) else START
            payload = (
                value if rng.random() > 0.02 else rng.choice([None, b"", value[:-9]])
            )
            rows[topic].append([arrival_time + delay, payload])

    for symbol, times in _generate_bar_times(rng).items():
        close = 40.0 + 25 * len(symbol)
        for i, time in enumerate(times):
            is_halted = 100 < i < 125
            close = close if is_halted else round(close + rng.gauss(0, 0.4), 2)
            for version in range(rng.choices([1, 2], [19, 1])[0]):
                load = (
                    rng.randrange(90)
                    if version or rng.random() < 0.03
                    else i * 70 // len(times)
                )
                add_row(
                    "bar_history",
                    history_row(next(ids), symbol, time, close * (1 + version), load),
                    skip_indices=(0, 11),
                )
            tick_times = [time, time, time + 20 * SECOND, time + MINUTE - MICROSECOND]
            for tick_time in rng.sample(tick_times, rng.randrange(4)):
                trade_price = round(close + rng.random(), 2)
                size = rng.choice([1, -5, 2**33])
                add_row(
                    "trade_ticks", [next(ids), tick_time, symbol, trade_price, size]
                )
            if rng.random() < 0.1:
                add_row(
                    "quote_ticks",
                    [
                        next(ids),
                        rng.choice(tick_times),
                        symbol,
                        close - rng.random(),
                        close + 0.1,
                    ],
                )
            if rng.random() < 0.2:
                add_row(
                    "sentiment_signals",
                    [next(ids), rng.choice(tick_times), symbol, rng.uniform(-1, 1)],
                )
            add_row(
                "log_returns",
                [next(ids), time.replace(minute=0), symbol, rng.gauss(0, 0.01)],
            )
            for second in rng.choices(
                [0, 30, 59], k=rng.choices([0, 1, 2], [4, 5, 1])[0]
            ):
                event_time = time + second * SECOND
                price = close if rng.random() > 0.02 else 0.0
                add_message(
                    "bar_messages",
                    event_time,
                    bar_json(event_time, symbol, price, volume=rng.randrange(9000)),
                )
                predicted = price + rng.choice([-1, 0, 0.125])
                add_message(
                    "prediction_messages",
                    event_time,
                    prediction_json(event_time, symbol, predicted, price),
                )
    for topic in ("bar_messages", "prediction_messages"):
        rows[topic] = [
            [next(ids), *message]
            for message in sorted(rows[topic], key=lambda message: message[0])
        ]
    return rows


def write_tables(sample_dir: Path, out_dir: Path, extra_rows: dict[str, list]) -> Path:
    """Copy the sample tables to ``out_dir``, prepending ``extra_rows`` (keyed by table name)."""
    for name in INPUT_SCHEMAS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [dict(zip(sample.column_names, row)) for row in extra_rows.get(name, [])]
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, sample.schema), sample]),
            out_dir / f"{name}.parquet",
        )
    return out_dir


def write_edge_case_tables(sample_dir: Path, out_dir: Path) -> Path:
    """Copy the sample tables, adding boundary, tied, duplicate, late-arriving and malformed rows."""
    return write_tables(sample_dir, out_dir, _generate_edge_case_rows(random.Random(7)))
