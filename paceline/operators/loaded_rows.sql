-- The rows of the registry uploads that have no fault.
SELECT upload_id, device_id, cyclist, threshold_speed FROM registry_rows
WHERE upload_id NOT IN (SELECT upload_id FROM registry_rejected_cells)
