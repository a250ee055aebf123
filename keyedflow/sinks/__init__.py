"""Writers: delimited and tuple text, size-bounded files, fan-out to several outputs, idempotent batch tables."""
