SELECT message_id, pos, port_number, frequency, attenuation, phase,
       frequency::FLOAT::DOUBLE AS frequency32,
       attenuation::FLOAT::DOUBLE AS attenuation32,
       phase::FLOAT::DOUBLE AS phase32
FROM message_elements
WHERE topic = 'WSS_16000A_telemetry'
