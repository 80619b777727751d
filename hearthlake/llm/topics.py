"""Compute word counts and keyword-based topic labels for corpora that lack them, for use in data mixing."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hearthlake.llm.columns import sanitize_text
from hearthlake.llm.tasks import apply_arrow_udf, make_struct_array
from hearthlake.llm.words import split_on_whitespace, terms

DEFAULT_TOPIC = "general"
# Space-separated keywords for each topic.
KEYWORDS = {
    "business": "market price customer company revenue invoice bank payment card account",
    "contact": "email phone contact mailto http https www com org net",
    "health": "patient doctor disease treatment hospital medicine symptom",
    "legal": "license licensed copyright rights court law liability contract",
    "science": "research experiment theory hypothesis equation physics biology",
    "software": "software api token password secret key function server database config",
}


def token_count_and_topic(
    docs_df: DataFrame, text_col: str = "text", keywords: Mapping[str, str] = KEYWORDS
) -> Column:
    """Return a struct column of `n_tokens` (split on ASCII whitespace) and the `topic` with the most keyword matches.

    Ties go to the topic listed first. Text with no matches, including null or empty text, gets `DEFAULT_TOPIC`.
    """
    keyword_terms = terms(pa.array(list(keywords.values()), pa.string()))
    keyword_index = pd.Index(keyword_terms.hashes())
    topic_ids = keyword_terms.text_numbers() + 1
    if not keyword_index.is_unique:
        raise ValueError("A keyword can point to one topic only")
    topics = np.array([DEFAULT_TOPIC, *keywords])

    def count_and_classify(texts: pa.Array) -> pa.StructArray:
        words = terms(texts)
        matches = keyword_index.get_indexer(words.hashes())
        scores = np.zeros((len(texts), len(topics)), np.int64)
        np.add.at(
            scores,
            (words.text_numbers()[matches >= 0], topic_ids[matches[matches >= 0]]),
            1,
        )
        return make_struct_array(
            n_tokens=np.diff(split_on_whitespace(texts).first),
            topic=topics[scores.argmax(axis=1)],
        )

    return apply_arrow_udf(
        docs_df.sparkSession,
        count_and_classify,
        "n_tokens long, topic string",
        sanitize_text(text_col),
    )
