"""Column expressions, plus Arrow kernels for the Avro payload encoding and decoding that Spark lacks here."""
