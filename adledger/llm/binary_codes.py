"""Binary codes and hash keys from iterative quantization (ITQ; Gong and Lazebnik, 2011).

ITQ learns a rotation of the principal components that aligns the data with the vertices of a
hypercube, producing balanced, stable bits. Codes from several rotations are concatenated and split
into one key per hash table, as in multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_BITS = 64
_ITERATIONS = 30
_PROBES = 2048
_BUCKET_ROWS = 8


@dataclass(frozen=True)
class BinaryQuantizer:
    """Maps unit vectors to binary codes, with near duplicates within Hamming ``radius``."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int = 0

    @property
    def tables(self) -> int:
        """Number of hash tables, and therefore of keys per code."""
        return self.planes.shape[1] // self.key_bits

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one sign bit per hyperplane."""
        return (unit_vectors - self.centre) @ self.planes > 0

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into one key per hash table, with the table index in the high bits."""
        bands = codes[:, : self.tables * self.key_bits].reshape(
            len(codes), self.tables, self.key_bits
        )
        return (
            bands @ (1 << np.arange(self.key_bits))
            | np.arange(self.tables) << self.key_bits
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit(
    sample: np.ndarray, rows: int, threshold: float, recall: float
) -> BinaryQuantizer:
    """Fit a quantizer on a ``sample`` of a dataset containing ``rows`` unit vectors.

    Key length grows with ``rows`` to keep buckets small. Rotations are added until the fraction of
    calibration pairs that collide in at least one table reaches ``recall``. Each calibration pair
    has a cosine similarity of exactly ``threshold``.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    # Train on half of the sample. Calibrating on the same half would overestimate recall.
    centred = sample[: (len(sample) + 1) // 2] - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_ROTATION_BITS:]
    projected = centred @ components
    # A centre inside a tight cluster would put near duplicates on opposite sides of every plane.
    max_centre_norm = max(0.0, 1 - math.sqrt(2 - 2 * threshold))
    centre = mean * min(1.0, max_centre_norm / max(np.linalg.norm(mean), 1e-12))
    key_bits = max(4, math.ceil(math.log2(max(rows / _BUCKET_ROWS, 1))))
    quantizer = BinaryQuantizer(centre, np.zeros((len(mean), 0)), key_bits)

    calibration_pairs = _make_calibration_pairs(
        sample[len(sample) // 2 :], threshold, rng
    )
    matched = np.zeros(_PROBES, bool)

    def evaluate_rotations(
        rotations: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        planes = components @ np.hstack(rotations)
        candidate = replace(
            quantizer, planes=planes[:, : planes.shape[1] // key_bits * key_bits]
        )
        left_keys, right_keys = (
            candidate.keys(candidate.bits(side)) for side in calibration_pairs
        )
        return candidate.planes, (left_keys == right_keys).any(axis=1) & ~matched

    num_components = components.shape[1]
    while matched.mean() < recall:
        shape = (math.ceil(key_bits / num_components), num_components, num_components)
        initial_rotations = list(np.linalg.qr(rng.normal(size=shape)).Q)
        planes, new_matches = evaluate_rotations(
            [learn_rotation(projected, init) for init in initial_rotations]
        )
        # In very low dimensions ITQ always converges to the same hypercube and adds no matches,
        # so fall back to the random rotations.
        if not new_matches.any():
            planes, new_matches = evaluate_rotations(initial_rotations)
        quantizer, matched = (
            replace(quantizer, planes=np.hstack([quantizer.planes, planes])),
            matched | new_matches,
        )
    distances = (
        quantizer.bits(calibration_pairs[0]) != quantizer.bits(calibration_pairs[1])
    ).sum(axis=1)
    return replace(quantizer, radius=int(distances[matched].max()))


def learn_rotation(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarization and orthogonal Procrustes updates."""
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-9 * rotation)
        rotation = u @ vt
    return rotation


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    # Perturb half of the anchors towards another sampled vector and half in a random direction.
    anchors, directions = sample[rng.integers(len(sample), size=(2, _PROBES))]
    noise = l2_normalize(rng.normal(size=anchors.shape))
    directions = np.where(
        np.arange(_PROBES)[:, None] % 2, directions + 1e-3 * noise, noise
    )
    orthogonal = l2_normalize(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    return anchors, l2_normalize(
        cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    )
