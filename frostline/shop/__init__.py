"""The library applied to a shop that keeps orders in a relational, a key-value and a document store.

Each query takes a session and the folder that holds the shop's tables. Jobs that write do so in a new workspace below
the session's shared folder, so the tables themselves never change. Beside each query lies SQL that states its result.
"""
