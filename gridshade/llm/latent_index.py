"""Match corpus passages to similar benchmark passages using latent semantic indexing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridshade.llm.passages import Terms, TfidfVectorizer
from gridshade.llm.randomized_svd import right_singular_vectors
from gridshade.llm.term_pairs import gram_rows

_PASSAGES_PER_BATCH = 512


@dataclass(frozen=True)
class LatentIndex:
    """A latent semantic index of passages.

    Attributes:
        space: TF-IDF vectorizer over the vocabulary of the indexed passages.
        term_vectors: each term's IDF-weighted latent vector, plus a final padding row of zeros.
        probes: one column per indexed passage, holding its latent vector scaled to a
            self-similarity of 1. This preserves recall for passages that the latent space only
            partly captures, at the cost of more false positives.
    """

    space: TfidfVectorizer
    term_vectors: np.ndarray
    probes: np.ndarray

    @staticmethod
    def fit(
        passages: Terms, vectorizer: TfidfVectorizer, texts: DataFrame, rank: int
    ) -> "LatentIndex":
        """Fit a latent space to `texts` (`text`, `weight`) by truncated SVD and index `passages`."""
        basis = right_singular_vectors(
            gram_rows(texts, vectorizer), len(vectorizer), rank
        )[1]
        weighted_basis = np.vstack(
            [basis * vectorizer.idf[:, None], np.zeros(basis.shape[1])]
        )
        term_vectors = weighted_basis.astype(np.float32)
        embeddings = _project(term_vectors, *vectorizer.vectors(passages))
        probes = embeddings / np.maximum(
            np.square(embeddings).sum(axis=1, keepdims=True), 1e-12
        )
        return LatentIndex(vectorizer, term_vectors, probes.T.copy())

    def search(
        self, terms: Terms, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query passage, indexed passage, cosine) for pairs scoring at least `min_cosine`."""
        term_ids, norms = self.space.vectors(terms)
        # Batch passages by their number of in-vocabulary terms to avoid summing zero padding.
        order = np.argsort(
            (term_ids < len(self.space)).sum(axis=1, dtype=np.uint8), kind="stable"
        )
        for start in range(0, len(order), _PASSAGES_PER_BATCH):
            batch = order[start : start + _PASSAGES_PER_BATCH]
            cosines = (
                _project(self.term_vectors, term_ids[batch], norms[batch]) @ self.probes
            )
            for hit in np.flatnonzero(cosines >= min_cosine).tolist():
                query_idx, match_idx = divmod(hit, cosines.shape[1])
                yield int(batch[query_idx]), match_idx, float(
                    cosines[query_idx, match_idx]
                )


def _project(
    term_vectors: np.ndarray, term_ids: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    embeddings = np.zeros((len(term_ids), term_vectors.shape[1]), np.float32)
    for ids in term_ids.T:
        if (ids == len(term_vectors) - 1).all():
            break
        embeddings += term_vectors.take(ids, axis=0)
    return embeddings / norms[:, None]
