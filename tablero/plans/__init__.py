"""Program jobs: each module turns one program's raw logs into published tables."""
