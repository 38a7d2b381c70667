"""Student dropout-risk analytics on Spark.

Composable DataFrame operators for attendance series, counsellor notes and
student records, plus MLlib-based cross-fitting, stacking, self-training and
decision tuning for imbalanced three-class risk scoring.
"""

__all__ = ["session"]
