"""Named reports: one function per report taking a session and the raw-table folder."""
