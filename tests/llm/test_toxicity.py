"""Tests for the toxicity model. All toxic terms are synthetic."""

from sunfleet.llm.toxicity import fit_toxicity_model
from tests.builders import make_df_from_tuples
from tests.llm.corpus import make_documents_df


def test_learns_rare_toxic_term_among_thousands_of_frequent_terms(spark):
    frequent_terms = " ".join(f"z{i}" for i in range(2100))
    toxic_texts = [f"{frequent_terms}. {i}" for i in range(30)] + [
        f"You blorg. {i}" for i in range(15)
    ]
    texts = toxic_texts + [f"You friend. {i}" for i in range(200)]
    labels_df = make_df_from_tuples(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = fit_toxicity_model(
        make_documents_df(spark, list(enumerate(texts))), labels_df
    )
    assert (
        model.score(make_documents_df(spark, [(1, "You blorg.")])).first().score >= 0.7
    )
