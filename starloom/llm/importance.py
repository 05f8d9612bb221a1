"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import log, shiftrightunsigned

from starloom.llm.documents import seeded_hash
from starloom.llm.ngram_ratio import NgramRatio
from starloom.llm.scratch import Scratch
from starloom.llm.texts import compute_text_columns
from starloom.operators.numbering import add_row_numbers


def resample(
    docs: DataFrame, model: NgramRatio, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample `fraction` of the rows without replacement, in proportion to their importance weights.

    A weight is the ratio of the text's likelihood under the target model to that under the raw
    model. Sampling uses the Gumbel top-k trick: add Gumbel noise to the log weights and keep the k
    largest sums. The sums are range-sorted without their texts, so k may be as large as the corpus.

    Returns `doc_id`, `n_ngrams`, `log_weight`, `gumbel_key`, `rank` and `kept` for every row.
    A null or empty text has log weight 0. The noise is a hash of seed, id and text, so results are
    deterministic and null ids are safe. Duplicate rows get consecutive ranks, and exactly
    k = round(`fraction` * rows) are kept. Empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to keep must be between 0 and 1, not {fraction}")
    weight_cols = compute_text_columns(
        model.log_likelihood_ratios, "log_weight double, n_ngrams long"
    )
    uniform = (shiftrightunsigned(seeded_hash(seed), 12) + 0.5) / float(2**52)
    sort_key = log(-log(uniform)) - weight_cols["log_weight"]

    with Scratch(docs.sparkSession) as scratch:
        weighted, stats = scratch.store_with(
            docs.select("doc_id", *weight_cols.values(), sort_key.alias("cost")),
            rows="count(*)",
        )
        ranked = add_row_numbers(weighted, ["cost", "doc_id"], "rank")
    selection_exprs = (
        "-cost AS gumbel_key",
        "rank",
        f"rank <= {round(fraction * stats['rows'])} AS kept",
    )
    return ranked.selectExpr("doc_id", "n_ngrams", "log_weight", *selection_exprs)
