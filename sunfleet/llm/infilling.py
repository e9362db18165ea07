"""The fill-in-the-middle transformation, which teaches a left-to-right model to infill (Bavarian et al., 2022).

A text is cut at two random boundaries of its units, and the middle is moved to the end behind sentinels. Tasks find
the cuts with a Fenwick tree over blocks of the texts, and return only their offsets. The draws, the rearranging and
its inverse are built-in functions, and nothing is shuffled.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.functions import sql_literal
from sunfleet.llm.batches import TEXT_EXPR, get_binary_buffers, apply_text_udf
from sunfleet.llm.fenwick import BlockIndex


def _is_letter_continuation(data: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return is_letter[1:] & is_letter[:-1]


# By kind of unit: for each byte after the first, whether it belongs to the unit of the byte before it.
_CONTINUATION_RULES = {
    "character": lambda data: np.zeros_like(data[1:], bool),
    "token": _is_letter_continuation,
    "line": lambda data: data[:-1] != ord("\n"),
}
_PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingOptions:
    """`fim_percent` of the texts are rearranged, and `spm_percent` of those have their suffix first.

    A `unit` is a character, a line, or a token: a run of ASCII letters or any other single character. The sentinels
    `prefix`, `suffix` and `middle` must not overlap themselves or each other, or a text could not be restored.
    """

    seed: int = 1
    unit: str = "token"
    fim_percent: int = 90
    spm_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if self.unit not in _CONTINUATION_RULES:
            raise ValueError(
                f"unknown unit {self.unit!r}; choose from {list(_CONTINUATION_RULES)}"
            )
        sentinels = self.prefix, self.suffix, self.middle
        run_on = (
            b.startswith(a[start:])
            for a, b in product(sentinels, repeat=2)
            for start in range(1, len(a))
        )
        if any(run_on) or any(a in b for a, b in permutations(sentinels, 2)):
            raise ValueError(f"the sentinels {sentinels} overlap")

    def sentinel(self, part: str) -> str:
        """SQL for the sentinel that stands before a part."""
        return sql_literal(getattr(self, part))


def find_cuts(
    texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array, unit: str
) -> dict:
    """Each text's `n_units`, and the sizes of its prefix and middle if it is cut after each draw modulo one more."""
    data, offsets = get_binary_buffers(texts)
    starts_point = data & 0xC0 != 0x80
    starts_unit = starts_point.copy()
    starts_unit[1:] &= ~_CONTINUATION_RULES[unit](data)
    starts_unit[offsets[offsets < len(data)]] = True

    index = BlockIndex(starts_unit, starts_point)
    units_before, points_before = index.count(offsets)
    n_units = np.diff(units_before)
    cuts = np.sort(
        [draws.to_numpy() % (n_units + 1) for draws in (first_draws, second_draws)],
        axis=0,
    )
    (low_byte, low_point), (high_byte, high_point) = (
        index.boundary(units_before[:-1] + cut) for cut in cuts
    )
    return {
        "n_units": n_units,
        "prefix_bytes": low_byte - offsets[:-1],
        "middle_bytes": high_byte - low_byte,
        "prefix_chars": low_point - points_before[:-1],
        "middle_chars": high_point - low_point,
    }


def fill_in_middle(
    documents: DataFrame, options: InfillingOptions = InfillingOptions()
) -> DataFrame:
    """Each document's (`doc_id`, `text`) `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    The form is psm or spm, after the order of the parts, or plain: then the output is the text and the sizes are null.
    An empty text stays plain, and so does one that holds a sentinel. A null text is an empty one, and bytes that are
    not UTF-8 become the replacement character. Texts may be of any length, and equal cuts give an empty middle.

    All draws come from a hash of seed and id, in which a null id is written as nothing. So repeated rows and retried
    tasks give the same output. Other columns are ignored, and no rows give none.
    """
    digest = f"sha2('{options.seed}:' || coalesce(string(doc_id), ''), 256)"
    draws = [
        f"bigint(conv(substr({digest}, {8 * place + 1}, 8), 16, 10))"
        for place in range(4)
    ]
    rows = documents.selectExpr("doc_id", f"{TEXT_EXPR} AS text")
    sizes = "n_units bigint, prefix_bytes int, middle_bytes int, prefix_chars bigint, middle_chars bigint"
    cuts = apply_text_udf(
        rows, partial(find_cuts, unit=options.unit), sizes, *draws[:2]
    )

    parts = {
        "prefix": "substring(binary(text), 1, cuts.prefix_bytes)",
        "middle": "substring(binary(text), cuts.prefix_bytes + 1, cuts.middle_bytes)",
        "suffix": "substring(binary(text), cuts.prefix_bytes + cuts.middle_bytes + 1)",
    }
    has_sentinel = " OR ".join(
        f"contains(text, {options.sentinel(part)})" for part in parts
    )
    arranged = " ".join(
        f"WHEN '{form}' THEN concat({', '.join(f'{options.sentinel(part)}, string({parts[part]})' for part in order)})"
        for form, order in _PART_ORDERS.items()
    )
    return rows.select("*", cuts.alias("cuts")).selectExpr(
        "doc_id",
        "cuts.n_units",
        f"""CASE WHEN text = '' OR {has_sentinel} OR {draws[2]} % 100 >= {options.fim_percent} THEN 'plain'
            WHEN {draws[3]} % 100 < {options.spm_percent} THEN 'spm' ELSE 'psm' END AS form""",
        "if(form = 'plain', NULL, cuts.prefix_chars) AS prefix_chars",
        "if(form = 'plain', NULL, cuts.middle_chars) AS middle_chars",
        f"CASE form {arranged} ELSE text END AS output",
    )


def restore_text_expr(options: InfillingOptions = InfillingOptions()) -> str:
    """SQL for the original text of a row of `fill_in_middle`, from its `output` and `form` alone."""

    def restored(order: tuple[str, ...]) -> str:
        parts = {
            part: f"split_part(output, {options.sentinel(part)}, 2)" for part in order
        }
        for part, following in zip(order, order[1:], strict=False):
            parts[part] = (
                f"substring_index({parts[part]}, {options.sentinel(following)}, 1)"
            )
        return f"concat({parts['prefix']}, {parts['middle']}, {parts['suffix']})"

    cases = " ".join(
        f"WHEN '{form}' THEN {restored(order)}" for form, order in _PART_ORDERS.items()
    )
    return f"CASE form {cases} ELSE output END"
