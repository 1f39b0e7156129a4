"""Text classifier: frozen text features, a trainable head or low-rank adapter,
distributed training with per-epoch checkpoints, scoring and persistence."""
