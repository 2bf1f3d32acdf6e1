"""DataFrame operators of the play-by-play pipeline and its analyses.

Operators named ``with_*`` add columns to the event (or player-play) frame
they receive and keep its rows; the other operators return a new relation.
Event-level work is keyed by ``game_id`` first, so after the one shuffle in
:func:`courtflow.operators.events.clean_events` every per-game window, join
and aggregate reuses the same partitioning.
"""
