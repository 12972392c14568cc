"""Execution helpers: work folders, size-checked broadcasts, slices in id order."""

from sextant.plans.joins import broadcast_if_small
from sextant.plans.ordering import contiguous_slice, id_at_rank
from sextant.plans.workspace import checkpoint_root, enable_checkpoints, work_dir

__all__ = ["broadcast_if_small", "contiguous_slice", "id_at_rank",
           "checkpoint_root", "enable_checkpoints", "work_dir"]
