"""Readers: input tables, the profile topic (files or Kafka), the API fetch log and HTTP, JDBC."""
