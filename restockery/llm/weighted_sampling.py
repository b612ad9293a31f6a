"""Improved consistent weighted sampling (weighted MinHash) for estimating weighted Jaccard similarity.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", ICDM 2010.
"""

import numpy as np

from restockery.llm.arrays import GOLDEN_RATIO_64, extend_hash, mix64

# Process features in chunks of this size to keep the working set in the CPU cache.
_FEATURES_PER_STEP = 256
_DRAWS_PER_SAMPLE = 5


def _uniform_draws(features: np.ndarray, num_samples: int) -> np.ndarray:
    """Return uniforms in (0, 1) of shape (draws, samples, features), deterministic per draw, sample and feature."""
    salts = mix64(
        np.arange(1, _DRAWS_PER_SAMPLE * (num_samples + 1) + 1, dtype=np.uint64)
        * GOLDEN_RATIO_64
    ).reshape(_DRAWS_PER_SAMPLE, num_samples + 1, 1)
    random_bits = (mix64(features + salts[:, :1]) >> 32).astype(np.uint32) * (
        salts[:, 1:].astype(np.uint32) | 1
    )
    random_bits >>= 9
    uniforms = random_bits.view(np.int32).astype(np.float32)
    uniforms += 0.5
    uniforms *= 2.0**-23
    return uniforms


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a signature of ``num_samples`` hashes whose collision probability is the weighted Jaccard similarity."""
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_STEP):
        chunk = slice(start, start + _FEATURES_PER_STEP)
        uniforms = _uniform_draws(features[chunk], num_samples)
        # In the paper's notation, r and c are Gamma(2, 1), beta is uniform, t is the quantized log weight and a is minimized.
        r = -np.log(uniforms[0] * uniforms[1])
        c = -np.log(uniforms[2] * uniforms[3])
        beta = uniforms[4]
        t = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_indices = np.arange(num_samples), log_a.argmin(axis=1)
        sample_hashes = extend_hash(
            features[chunk][min_indices[1]],
            t[min_indices].astype(np.int64).view(np.uint64),
        )
        signature = np.where(log_a[min_indices] < min_log_a, sample_hashes, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_indices])
    return signature


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed key per LSH band. Two signatures share a key when they match in all rows of that band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in signature.reshape(-1, num_bands):
        keys = extend_hash(keys, row)
    return keys.view(np.int64)


def weighted_intersection(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each feature shared by two non-empty vectors. ``other_features`` must be ascending."""
    indices = np.minimum(
        np.searchsorted(other_features, features), len(other_features) - 1
    )
    return float(
        np.minimum(weights, other_weights[indices]).sum(
            dtype=float, where=other_features[indices] == features
        )
    )
