"""Foreground masks: their quality on new stacks, and their descriptions of pixels."""

import numpy as np

from cairn.operators import segments
from cairn.plans import volumes
from cairn.sources import stacks


def test_descriptions_equal_plain_means():
    image = np.random.default_rng(1).integers(0, 256, (7, 9), np.uint8)
    wide, found = np.pad(image.astype(int), 2, mode="edge"), segments.descriptions(image)
    for y in range(7):
        for x in range(9):
            assert found[y, x] == int(image[y, x]) // 4 * 64 + wide[y : y + 5, x : x + 5].sum() // 25 // 4


def test_masks_of_new_stacks(spark, sf001):
    masks = {(r.stack_id, r.page): np.frombuffer(r.mask, np.uint8) for r in volumes.segment_stacks(spark, sf001).collect()}
    pages = volumes.stack_pages_from_tiff(spark, sf001)
    assert masks.keys() == {(r.stack_id, r.page) for r in pages.where("kind = 'image'").collect()}
    right = {0: [0, 0], 1: [0, 0]}
    for r in stacks.layers(pages).collect():
        dist, mask = np.frombuffer(r.dist, np.uint8), masks[r.stack_id, r.z]
        for value, known in ((1, dist <= 1), (0, dist > 3)):
            right[value][0] += int((mask[known] == value).sum())
            right[value][1] += int(known.sum())
    assert all(good >= 0.9 * n > 0 for good, n in right.values()), right
