"""Machine learning models trained on trip data.

Training uses every row, without sampling. For algorithms that need multiple passes, Spark first
aggregates the rows into weighted bins or moments, and each pass reads only those aggregates.
"""
