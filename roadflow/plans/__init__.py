"""Whole jobs: each reads the tables of a data folder and answers one question.

Every job takes ``(spark, folder)`` plus keyword parameters and returns a
DataFrame; nothing is collected. Jobs that must leave tables behind (landing,
upserts, sinks) write under the session's shared folder unless given one.
"""
