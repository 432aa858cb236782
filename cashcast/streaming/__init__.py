"""Structured Streaming jobs over the transaction feed and the landing folder.

Every job reads its feed with ``readStream``, handles each micro-batch in
``foreachBatch`` with an idempotent merge (so a micro-batch replayed after a
failure changes nothing), and keeps its progress in a checkpoint folder, so
a stopped job resumes where it stopped.  ``trigger(availableNow=True)`` runs
a job over what has arrived and stops; a long-running deployment uses a
processing-time trigger instead.
"""
