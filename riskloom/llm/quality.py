"""Document quality scoring, trained on document-level labels with attention pooling over passages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, pack, unpack
from riskloom.llm.attention import AttentionNetwork, TrainingConfig
from riskloom.llm.passages import NUM_FEATURES, encode_passages
from riskloom.llm.tasks import select_id_and_text, named, with_text_results
from riskloom.operators.reshape import create_small_dataframe

_MAX_LOG_ODDS = 40.0
# Cap each document's share of the byte budget so that a few very large ones cannot dominate the sample.
_MAX_DOCUMENT_SHARE = 1 / 16


def _encode_texts(texts: pa.Array) -> list[pa.Array]:
    features, bag_sizes = encode_passages(texts)
    return [pack(features, sizes_to_offsets(bag_sizes) * NUM_FEATURES)]


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample whole labelled texts in order of their id hash, up to the document and byte limits."""
    texts = texts.withColumn("edition", F.xxhash64("text"))
    labelled_sizes = (
        texts.groupBy("doc_id", "edition")
        .agg(F.sum(F.octet_length("text") + 1))
        .join(labels, "doc_id")
    )
    candidates = labelled_sizes.orderBy(
        F.xxhash64("doc_id"), "doc_id", "edition"
    ).limit(max_documents)
    selected, remaining_bytes = [], max_bytes
    for doc_id, text_hash, size, label in candidates.collect():
        if size <= min(remaining_bytes, max_bytes * _MAX_DOCUMENT_SHARE):
            remaining_bytes -= size
            selected.append((doc_id, text_hash, label))
    selected_df = create_small_dataframe(
        texts.sparkSession, selected, "doc_id bigint, edition bigint, label double"
    )
    return texts.join(F.broadcast(selected_df), ["doc_id", "edition"])


@dataclass(frozen=True)
class QualityModel:
    network: AttentionNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_documents: int = 8000,
        max_bytes: int = 24 << 20,
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on `labels`, which mark a subset of the ids in `docs` as good (1) or bad (0).

        The network is fitted to a deterministic sample of whole texts, encoded on the executors. The sample is
        limited to `max_documents` texts and `max_bytes` in total, and skips texts larger than 1/16 of `max_bytes`.
        Null labels are ignored, and multiple labels for one id are averaged. With no labelled documents there are
        no negative examples, so the model scores every document as 1.
        """
        doc_labels = labels.select(
            named(id_column).cast("long"), named(label_column).cast("double")
        ).toDF("doc_id", "mark")
        doc_labels = (
            doc_labels.where("mark BETWEEN 0 AND 1")
            .groupBy("doc_id")
            .agg(F.avg("mark").alias("label"))
        )
        sample = _sample_labelled_texts(
            select_id_and_text(docs, id_column, text_column),
            doc_labels,
            max_documents,
            max_bytes,
        )
        bags = (
            with_text_results(sample, "text", _encode_texts, "passages binary")
            .drop("text")
            .toArrow()
        )
        if not len(bags):
            return cls(
                AttentionNetwork.untrained(NUM_FEATURES, training, _MAX_LOG_ODDS)
            )
        bags = bags.sort_by([("doc_id", "ascending"), ("edition", "ascending")])
        values, offsets = unpack(bags["passages"], np.float32)
        features = values.reshape(-1, NUM_FEATURES)
        bag_sizes = np.diff(offsets) // NUM_FEATURES
        return cls(
            AttentionNetwork.fit(
                features, bag_sizes, bags["label"].to_numpy(), training
            )
        )

    def _judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        features, bag_sizes = encode_passages(texts)
        result = self.network.forward(features, bag_sizes)
        offsets = sizes_to_offsets(bag_sizes).astype(np.int32)
        return result.scores, pa.ListArray.from_arrays(
            offsets, result.attention.astype(np.float32)
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score`, the probability that a document is good, and `attention`, the weight of each passage.

        The score depends only on the text, which is never truncated, so identical texts get the same score. Null
        text is treated as empty. Row order and duplicate rows are preserved, and existing `score` or `attention`
        columns are replaced.
        """
        return with_text_results(
            docs, text_column, self._judge, "score double, attention array<float>"
        )
