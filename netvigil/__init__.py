"""netvigil: unsupervised network-intrusion detection on Spark.

Connection records are validated, encoded into a fixed feature vector
(hashed or one-hot categoricals plus the raw numeric counters), clustered
with k-means, and scored by their squared distance to the nearest centre.
Rows above a percentile threshold are anomalies.  Everything runs as
DataFrame plans; only centres, vocabularies and scalars reach the driver.
"""

__version__ = "0.1.0"
