"""Column builders and per-row helpers: frames, rules, time and the Avro codec."""
