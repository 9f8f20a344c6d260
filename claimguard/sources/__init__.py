"""Readers and writers: topic landings, the wire log, the outbox and the alert mirror."""
