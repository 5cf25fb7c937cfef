"""End-to-end jobs over the domain tables.

Every job takes a session and the folder that holds the tables, reads what it
needs, and returns a DataFrame. Jobs that are required to persist results also
write them, under the session's shared folder unless an output folder is given.
"""
