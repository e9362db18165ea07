"""Split each plant's history, ordered by `ts` and `row_id`, into cross-validation folds and a test set.

Cut points divide the rows into numbered *segments*. Fold f trains on segments 0 through f and validates on segment
f + 1. The last segment is the test set, so training on all training rows is treated as an extra, *final* fold.
With no folds, segment 0 is the training set and segment 1 is the test set.

To avoid sorting a whole plant in one task, each cut point is located by counting rows per day and then searching only
the day that contains it. Rows are assigned to segments by comparing them with their plant's cut points.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from sunfleet.operators.lookup import Lookup
from sunfleet.operators.quality import IS_USABLE
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize

TEST_SHARE = 0.2
N_FOLDS = 5

# Order-preserving buckets, from coarse to fine. The intermediate levels are used only while a bucket is too large.
_DAY_BUCKET = {"day": "date(ts)"}
_FINER_BUCKETS = (
    {"at": "ts"},
    {"id_range": "shiftright(row_id, 40)"},
    {"id_block": "shiftright(row_id, 20)"},
)
_ROW_BUCKET = {"cut_ts": "ts", "cut_row_id": "row_id"}


def filter_usable_rows(history: DataFrame) -> DataFrame:
    """Return the rows that are valid for training or testing."""
    return history.where(IS_USABLE)


def _alias_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def _refine_buckets(
    df: DataFrame, targets: Lookup, current: Mapping[str, str], finer: Mapping[str, str]
) -> DataFrame:
    """Narrow each target row, at offset `skip` in its current bucket, to the finer bucket that contains it."""
    bucket_rows = targets.attach(
        df.selectExpr("plant_id", *_alias_exprs(current), *_alias_exprs(finer)),
        ["plant_id", *current],
    )
    target_keys = ["plant_id", "n_rows", "cut_no"]
    window_spec = f"PARTITION BY plant_id, cut_no ORDER BY {', '.join(finer)}"
    return (
        summarize(
            bucket_rows, [*target_keys, "skip", *current, *finer], "count(*) AS size"
        )
        .selectExpr(
            *target_keys,
            *current,
            *finer,
            "size",
            f"skip - (sum(size) OVER ({window_spec}) - size) AS skip",
        )
        .where("skip >= 0 AND skip < size")
    )


@dataclass(frozen=True)
class TimeSplit:
    """Chronological split that holds out the last ``ceil(test_share * n)`` of a plant's n rows as its test set.

    The t training rows yield `n_folds` validation sets of ``t // (n_folds + 1)`` rows each, ending where the test set
    starts. Rows with duplicate timestamps are counted individually and may fall on both sides of a cut point.
    """

    test_share: float = TEST_SHARE
    n_folds: int = 0
    rows_per_sort: int = 2**20

    def __post_init__(self):
        if not 0 < self.test_share < 1 or self.n_folds < 0:
            raise ValueError(
                f"a split needs a test share between 0 and 1 and 0 or more folds: {self}"
            )

    @property
    def final_fold(self) -> int:
        return self.n_folds

    @property
    def is_test(self) -> str:
        return f"segment > {self.n_folds}"

    @property
    def split_name(self) -> str:
        return f"if({self.is_test}, 'test', 'train') AS split_name"

    @property
    def _train_share(self) -> Fraction:
        return 1 - Fraction(self.test_share).limit_denominator(10_000)

    @property
    def n_train(self) -> str:
        """SQL for the training set size given `n_rows`. Integer arithmetic keeps rounding errors from shifting a cut."""
        return f"(n_rows * {self._train_share.numerator} div {self._train_share.denominator})"

    @property
    def min_rows(self) -> int:
        """The minimum row count for every segment to be non-empty."""
        return math.ceil((self.n_folds + 1) / self._train_share)

    def cuts(self, df: DataFrame, min_rows: int = 0) -> DataFrame:
        """Compute the cut points for each plant with at least `min_rows` rows.

        The result has `n_rows`, `n_train`, and a ``cut_<s>`` column identifying the first row of each segment s >= 1.
        """
        fold_size = f"({self.n_train} div {self.n_folds + 1})"
        start_offsets = ", ".join(
            f"{self.n_train} - {folds_left} * {fold_size}"
            for folds_left in range(self.n_folds, -1, -1)
        )
        cut_buckets = (
            summarize(df, ["plant_id", *_alias_exprs(_DAY_BUCKET)], "count(*) AS size")
            .selectExpr(
                "*",
                "sum(size) OVER (PARTITION BY plant_id ORDER BY day) - size AS before",
                "sum(size) OVER (PARTITION BY plant_id) AS n_rows",
            )
            .where(f"n_rows >= {min_rows}")
            .selectExpr("*", f"posexplode(array({start_offsets})) AS (cut_no, start)")
            .selectExpr("* EXCEPT (before, start)", "start - before AS skip")
            .where("skip >= 0 AND skip < size")
        )
        bucket_exprs = dict(_DAY_BUCKET)
        for finer in (*_FINER_BUCKETS, None):
            targets, metrics = Lookup.measured(
                cut_buckets, "coalesce(max(size), 0) AS largest"
            )
            if finer is None or metrics["largest"] <= self.rows_per_sort:
                break
            cut_buckets = _refine_buckets(df, targets, bucket_exprs, finer)
            bucket_exprs |= finer
        return summarize(
            _refine_buckets(df, targets, bucket_exprs, _ROW_BUCKET),
            ["plant_id", "n_rows", f"{self.n_train} AS n_train"],
            *(
                f"max(if(cut_no = {cut_no}, struct(cut_ts AS ts, cut_row_id AS row_id), NULL)) AS {name}"
                for cut_no, name in enumerate(self._cut_names)
            ),
        )

    @property
    def _cut_names(self) -> list[str]:
        return [f"cut_{segment}" for segment in range(1, self.n_folds + 2)]

    def assign(self, df: DataFrame, plants: Lookup) -> DataFrame:
        """Add `segment`, `split_name` and the non-cut columns of `plants`, a lookup that includes the output of `cuts`."""
        cut_indicators = (
            f"int(ts > {cut}.ts OR (ts = {cut}.ts AND row_id >= {cut}.row_id))"
            for cut in self._cut_names
        )
        return plants.attach(df, ["plant_id"]).selectExpr(
            f"* EXCEPT ({', '.join(self._cut_names)})",
            f"{' + '.join(cut_indicators)} AS segment",
            self.split_name,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `segment`, `split_name`, and the plant's `n_rows` and `n_train`."""
        return self.assign(df, Lookup.of(self.cuts(df)))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add `seq_no`, a zero-based row number per plant, and `split_name`.

        Rows are range-partitioned, then sorted and numbered within each partition. The result is materialized because
        recomputing it could change the partition boundaries. Each number is then offset by the plant's row count in
        the preceding partitions.
        """
        sort_keys = ("plant_id", "ts", "row_id")
        partitioned = materialize(
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr(
                "*",
                "spark_partition_id() AS range_no",
                "monotonically_increasing_id() AS place",
            )
        )
        partition_sizes = summarize(
            partitioned,
            ["plant_id", "range_no"],
            "count(*) AS size",
            "min(place) AS first_place",
        )
        offsets = partition_sizes.selectExpr(
            "plant_id",
            "range_no",
            "sum(size) OVER (PARTITION BY plant_id ORDER BY range_no) - size - first_place AS shift",
            "sum(size) OVER (PARTITION BY plant_id) AS n_rows",
        )
        return (
            Lookup.of(offsets)
            .attach(partitioned, ["plant_id", "range_no"])
            .selectExpr(
                *df.columns,
                "place + shift AS seq_no",
                f"if(seq_no < {self.n_train}, 'train', 'test') AS split_name",
            )
        )

    def fold_rows(self, df: DataFrame) -> DataFrame:
        """Return the training rows with their `segment`, excluding plants with too few rows to fill every fold."""
        plants = Lookup.of(self.cuts(df, self.min_rows))
        return self.assign(df, plants).where(f"NOT {self.is_test}")


def split_timeline(df: DataFrame) -> DataFrame:
    """Return the row count, time range and elapsed full 24-hour days of each plant's training and test sets."""
    return summarize(
        df,
        ["plant_id", "split_name"],
        "count(*) AS n_rows",
        "min(ts) AS start_ts",
        "max(ts) AS end_ts",
        "extract(DAY FROM max(ts) - min(ts)) AS elapsed_days",
    )


def fold_summary(df: DataFrame) -> DataFrame:
    """Return the sizes and time bounds of each plant's folds, given the output of `TimeSplit.fold_rows`."""
    preceding_window = "OVER (PARTITION BY plant_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    segments = summarize(
        df,
        ["plant_id", "segment"],
        "count(*) AS n_valid",
        "min(ts) AS valid_start_ts",
        "max(ts) AS valid_end_ts",
        "sum(generation) AS valid_generation",
    )
    return segments.selectExpr(
        "plant_id",
        "segment - 1 AS fold_no",
        f"sum(n_valid) {preceding_window} AS n_fit",
        "n_valid",
        f"max(valid_end_ts) {preceding_window} AS fit_end_ts",
        "valid_start_ts",
        "valid_end_ts",
        "valid_generation",
    ).where("fold_no >= 0")
