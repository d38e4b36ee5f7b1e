"""Readers and writers: raw trip files, their profiles, the fact and staging tables, delimited text and JDBC."""
