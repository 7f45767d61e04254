SELECT vulnerability_id, summary, details, modified FROM vulnerabilities WHERE vulnerability_id = 'VUL-2025-27140'
