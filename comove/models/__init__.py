"""Statistical and machine learning models.

Cross-pair models are trained with Spark. Per-pair models are fitted in NumPy on batches of packed histories
distributed across the cluster. The size of each history is bounded by the number of calendar periods.
"""
