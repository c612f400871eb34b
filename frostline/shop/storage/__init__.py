"""Archive storage management: file size metrics, audits and expiration."""
