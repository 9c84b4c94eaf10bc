"""Inputs: text files and watched folders, sockets, Kafka and archived broker records, landed files, named tables."""
