"""Tables that are stored by day and change together.

Each change writes the days it touches to a new folder and then publishes one
small state file, which names for every table the folder of each of its days.
Readers follow the latest state, so they see a change to all tables or none of it,
and the files of other days stay as they are.  A change that was stopped leaves
files that no state names; earlier states stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources import fs

DAY = "stored_day"
UNDATED = "undated"


def day_of_row() -> Column:
    return F.coalesce(F.col("date").cast("string"), F.lit(UNDATED))


@dataclass(frozen=True)
class State:
    number: int = 0
    #: The last change, in the words of the one who made it.
    change: str = ""
    #: Table: day: folder.
    days: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


class DayTables:
    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        """``schemas`` gives each table's columns as DDL; all have a ``date``."""
        self.spark, self.root = spark, root.rstrip("/")
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}

    def state(self, number: int | None = None) -> State:
        """The latest state, or an earlier one by its number."""
        numbers = [int(n[6:-5]) for n in fs.list_names(self.spark, self.root) if n.startswith("state-") and n.endswith(".json")]
        if number is None:
            number = max(numbers, default=0)
        elif number not in numbers:
            raise FileNotFoundError(f"no state {number} under {self.root}")
        return State(**json.loads(fs.read_text(self.spark, self._state_path(number)))) if number else State()

    def read(self, table: str, state: State, days: Collection[str] | None = None) -> DataFrame:
        """A table as ``state`` has it, or some of its days.  Only their files are read."""
        folders = [folder for day, folder in state.days.get(table, {}).items() if days is None or day in days]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*folders)

    def write(self, table: str, rows: DataFrame) -> dict[str, str]:
        """Store whole days; returns their folders, for :meth:`publish`.  Rows that
        have the column ``DAY`` are laid out by it already."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        # A day is dealt to as many tasks as its share of a usual session's shuffles.
        spread = F.pmod(F.xxhash64("id"), F.lit(1 + int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 50))
        if DAY not in rows.columns:
            rows = rows.withColumn(DAY, day_of_row()).repartition(DAY, spread).sortWithinPartitions(DAY, "store_nbr", "family", "id")
        rows.write.partitionBy(DAY).parquet(folder)
        names = [n for n in fs.list_names(self.spark, folder) if n.startswith(f"{DAY}=")]
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in names}

    def publish(self, last: State, change: str, written: Mapping[str, Mapping[str, str]], gone: Mapping[str, Collection[str]]) -> State:
        """Make ``written`` days, and the absence of days that are ``gone``, count.
        Fails if another change was published after ``last``."""
        days = {
            table: {day: f for day, f in last.days.get(table, {}).items() if day not in gone.get(table, ())} | dict(written.get(table, {}))
            for table in self.schemas
        }
        state = State(last.number + 1, change, days)
        fs.publish_text(self.spark, self._state_path(state.number), json.dumps(vars(state)))
        return state

    def _state_path(self, number: int) -> str:
        return f"{self.root}/state-{number:08d}.json"
