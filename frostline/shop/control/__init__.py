"""Plans, audits and alarms from the control log and the retention policies."""
