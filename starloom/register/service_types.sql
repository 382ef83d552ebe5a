-- The service type that each list stands for.
SELECT * FROM (VALUES
    ('medical_services', 'Medical'),
    ('surgical_services', 'Surgical'),
    ('og_services', 'Obsterics and Gynecology'),
    ('pediatrics_services', 'Pediatrics'),
    ('dental_services', 'Dental'),
    ('sc_services', 'Specific Clinical')) AS types(field_name, service_type)
