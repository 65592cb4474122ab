"""DataFrame-to-DataFrame operators: cleaning, queries, trends, behaviour,
security, anomalies, door intelligence, header mapping, learned models and
operational logs. Each takes DataFrames and parameters and returns a lazy
DataFrame, so they chain with `df.transform`."""
