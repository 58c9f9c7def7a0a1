"""Job plans: the two marts, their publication, reports, audits and batch analytics."""
