"""riskmart: a Spark-native credit-risk datamart, model bank and monitor.

Monthly loan, customer and activity feeds are landed, cleaned and turned into delinquency labels
and point-in-time features; MLlib models are trained, banked and used to score cohorts; scores are
monitored for discrimination (AUC, Gini, F-beta) and drift (population stability index).
"""
