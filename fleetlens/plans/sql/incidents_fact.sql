-- incidents_fact: incidents with status, type, severity, cost and hours to resolution.
SELECT
    incident_id, rental_id, vehicle_id, user_id, status AS incident_status, incident_type, severity,
    description, police_report_filed, estimated_cost, reported_at, resolved_at,
    date_diff('hour', reported_at, resolved_at) AS resolution_time_hours,
    created_at, CAST(created_at AS DATE) AS created_date, updated_at
FROM stage_incidents
