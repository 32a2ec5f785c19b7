"""Job entry points. Each takes ``(spark, folder)``, where ``folder`` contains a study's tables."""
