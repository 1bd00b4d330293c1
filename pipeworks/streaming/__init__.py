"""Micro-batch drivers: each batch reuses the batch operators through foreachBatch."""
